SELECT *, (receita_total - despesas_total)::DECIMAL(18, 2) AS lucro,
       lucro::DOUBLE / nullif(receita_total, 0) AS margem_lucro,
       if(id_data = 20180101, 0, lucro::DOUBLE / nullif(lag(lucro) OVER (ORDER BY id_data), 0) - 1) AS evolucao_lucro
FROM (
    SELECT id_data, coalesce(revenue, 0)::DECIMAL(18, 2) AS receita_total,
           coalesce(costs, 0)::DECIMAL(18, 2) AS despesas_total
    FROM calendar_months
    LEFT JOIN (SELECT month_key(sold) AS id_data, sum(amount) AS revenue FROM cash_sales GROUP BY ALL) USING (id_data)
    LEFT JOIN (SELECT month_key(booked) AS id_data, sum(amount) AS costs FROM expenses
               WHERE origem = 'cash' GROUP BY ALL) USING (id_data)
)

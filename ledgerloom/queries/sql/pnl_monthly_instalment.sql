SELECT id_data, coalesce(revenue, 0)::DECIMAL(18, 2) AS receita_total,
       coalesce(costs, 0)::DECIMAL(18, 2) AS despesas_total, coalesce(owed, 0)::DECIMAL(18, 2) AS parcelamentos_receber,
       coalesce(gateway, 0)::DECIMAL(18, 2) AS faturamento_gateway,
       coalesce(profit, 0)::DECIMAL(18, 2) AS lucro,
       coalesce(profit::DOUBLE / nullif(revenue, 0), 0) AS margem_lucro,
       coalesce(round(profit::DOUBLE / nullif(lag(profit) OVER (ORDER BY id_data), 0) - 1, 6), 0) AS evolucao_lucro,
       coalesce(net, 0)::DECIMAL(18, 2) AS lucro_pag,
       coalesce(net::DOUBLE / nullif(gateway, 0), 0) AS margem_lucro_pag,
       coalesce(round(net::DOUBLE / nullif(lag(net) OVER (ORDER BY id_data), 0) - 1, 6), 0) AS evolucao_lucro_pag
FROM (
    SELECT *, revenue - costs AS profit, coalesce(gateway, 0) - costs AS net
    FROM calendar_months
    LEFT JOIN (SELECT month_key(paid) AS id_data, sum(total) AS revenue FROM contracts GROUP BY ALL) USING (id_data)
    LEFT JOIN (SELECT month_key(due) AS id_data, sum(instalment) AS owed FROM dues GROUP BY ALL) USING (id_data)
    LEFT JOIN (SELECT month_key(sold) AS id_data, sum(billed) AS gateway FROM billing GROUP BY ALL) USING (id_data)
    LEFT JOIN (SELECT month_key(booked) AS id_data, sum(amount) AS costs FROM expenses
               WHERE origem = 'instalment' GROUP BY ALL) USING (id_data)
    WHERE data <= (SELECT max(due) FROM dues)
)

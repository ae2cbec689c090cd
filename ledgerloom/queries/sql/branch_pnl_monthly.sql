WITH postings AS (
    SELECT branch_id, origem, month_key(sold) AS id_data, amount AS revenue, 0 AS costs
    FROM purchases WHERE amount IS NOT NULL
    UNION ALL
    SELECT branch_id, origem, month_key(booked), 0, amount
    FROM expenses WHERE amount IS NOT NULL AND in_calendar(booked)
), spine AS (
    SELECT branch_id, origem, id_data
    FROM (SELECT branch_id, origem, min(id_data) AS opened, max(id_data) AS closed FROM postings GROUP BY ALL)
    JOIN calendar_months ON id_data BETWEEN opened AND closed
)
SELECT *, (receita_total - despesas_total)::DECIMAL(18, 2) AS lucro,
       lucro::DOUBLE / nullif(receita_total, 0) AS margem_lucro,
       lucro::DOUBLE / nullif(lag(lucro) OVER (PARTITION BY branch_id, origem ORDER BY id_data), 0) - 1
           AS evolucao_lucro
FROM (SELECT branch_id, origem, id_data, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS receita_total,
             coalesce(sum(costs), 0)::DECIMAL(18, 2) AS despesas_total
      FROM spine LEFT JOIN postings USING (branch_id, origem, id_data) GROUP BY ALL)

WITH active AS (
    SELECT vendedor, month_key(paid) AS id_data, sum(total) AS sold
    FROM contracts WHERE vendedor IS NOT NULL AND in_calendar(paid) GROUP BY ALL
), spine AS (
    SELECT vendedor, id_data
    FROM (SELECT vendedor, min(id_data) AS began, max(id_data) AS ended FROM active GROUP BY ALL)
    JOIN calendar_months ON id_data BETWEEN began AND ended
)
SELECT *, (dense_rank() OVER (PARTITION BY id_data ORDER BY valor_ytd DESC))::INTEGER AS ranking_ytd
FROM (
    SELECT vendedor, id_data, coalesce(sold, 0)::DECIMAL(18, 2) AS valor_total,
           (sum(valor_total) OVER (PARTITION BY vendedor, id_data // 10000 ORDER BY id_data))::DECIMAL(18, 2)
               AS valor_ytd,
           valor_total::DOUBLE / nullif(lag(valor_total) OVER (PARTITION BY vendedor ORDER BY id_data), 0) - 1 AS growth
    FROM spine LEFT JOIN active USING (vendedor, id_data)
)

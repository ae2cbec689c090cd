WITH sales AS (
    SELECT *, month_key(paid) AS id_data, coalesce(received_at >= TIMESTAMP '2025-06-01', false) AS late
    FROM contracts WHERE in_calendar(paid)
), totals AS (
    SELECT vendedor, id_data, count(*) AS total_vendas, sum(total)::DECIMAL(18, 2) AS valor_total,
           sum(total) FILTER (NOT late) AS earlier, bool_or(late) AS any_late, bool_and(late) AS is_new
    FROM sales GROUP BY ALL
)
SELECT vendedor, id_data, total_vendas, valor_total,
       (dense_rank() OVER (PARTITION BY id_data ORDER BY valor_total DESC NULLS LAST))::INTEGER AS ranking,
       if(is_new, NULL, dense_rank() OVER (PARTITION BY id_data, is_new ORDER BY earlier DESC NULLS LAST))::INTEGER
           AS previous_ranking,
       bool_or(any_late) OVER (PARTITION BY id_data) AS restated
FROM totals

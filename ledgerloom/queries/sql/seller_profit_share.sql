SELECT id_vendedor, id_data, valor_total, pool,
       (0.01 * (pool_cents * (sum(cents) OVER so_far) // (sum(cents) OVER whole_month)
                - pool_cents * (sum(cents) OVER so_far - cents) // (sum(cents) OVER whole_month))::BIGINT)
           ::DECIMAL(18, 2) AS payout
FROM (
    SELECT id_vendedor, id_data, valor_parcelas_total AS valor_total, (lucro * 0.1)::DECIMAL(18, 2) AS pool,
           (valor_total * 100)::HUGEINT AS cents, (pool * 100)::HUGEINT AS pool_cents
    FROM seller_ranking_monthly JOIN pnl_monthly_instalment USING (id_data)
    WHERE id_vendedor IS NOT NULL AND valor_total > 0 AND pool > 0
)
WINDOW whole_month AS (PARTITION BY id_data), so_far AS (PARTITION BY id_data ORDER BY id_vendedor)

WITH planned AS (
    SELECT branch_id, origem,
           max([id_data // 100 % 100, meta_vendas_1_cum]) FILTER (meta_vendas_1_cum > 0 AND id_data <= 20250501) AS pace,
           max([id_data // 100 % 100, meta_vendas_1_cum]) FILTER (meta_vendas_1_cum > 0) AS last_1,
           max([id_data // 100 % 100, meta_vendas_2_cum]) FILTER (meta_vendas_2_cum > 0) AS last_2
    FROM fact_targets WHERE id_data // 10000 = 2025 GROUP BY ALL
), counted AS (
    SELECT branch_id, origem, count(sold) AS vendas, pace[1]::INTEGER AS pace_month,
           count(*) FILTER (month(sold) <= pace[1]) AS vendas_at_pace, pace[2] AS target_so_far,
           last_1[2] * 12 // last_1[1] AS target_1, last_2[2] * 12 // last_2[1] AS target_2
    FROM planned
    LEFT JOIN (SELECT * FROM purchases WHERE sold BETWEEN DATE '2025-01-01' AND DATE '2025-05-31')
        USING (branch_id, origem)
    GROUP BY ALL
)
SELECT *, if(pace_month IS NULL, NULL, greatest(vendas_at_pace * target_1 / target_so_far, vendas)) AS projected,
       CASE WHEN projected >= target_2 THEN 2 WHEN projected >= target_1 THEN 1 WHEN projected >= 0 THEN 0 END
           AS projected_tier
FROM counted

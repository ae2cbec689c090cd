SELECT branch_id, ano::INTEGER AS ano, tier, target, coalesce(len(instants), 0) AS vendas,
       instants[target] AS reached_at
FROM (SELECT branch_id, ano, unnest([1, 2]) AS tier, unnest([max(meta_1_instalment), max(meta_2_instalment)]) AS target
      FROM bronze_targets WHERE data_meta IS NOT NULL GROUP BY branch_id, ano)
LEFT JOIN (SELECT branch_id, year(paid) AS ano, list(received_at ORDER BY received_at) AS instants
           FROM contracts WHERE received_at IS NOT NULL GROUP BY ALL) USING (branch_id, ano)
WHERE target > 0

SELECT sheet_id, row_pos, branch_id, nome, day_key(paid) AS id_data, count(*) OVER alike AS copies,
       try_cast(total::DECIMAL(28, 2) * (copies - 1) AS DECIMAL(18, 2)) AS overstated
FROM contracts
WHERE nome IS NOT NULL AND paid IS NOT NULL
WINDOW alike AS (PARTITION BY branch_id, nome, paid, tipo_produto, vendedor, n, instalment)
QUALIFY copies > 1 AND row_number() OVER (alike ORDER BY sheet_id, row_pos) = 1

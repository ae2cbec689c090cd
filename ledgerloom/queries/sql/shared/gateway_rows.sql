SELECT *, day_text(data_venda) AS typed, row_number() OVER (PARTITION BY sheet_id ORDER BY row_pos) AS place
FROM revenue_rows
WHERE faturamento = 'Gateway'

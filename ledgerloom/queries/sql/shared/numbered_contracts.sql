SELECT *, row_number() OVER (ORDER BY nome NULLS FIRST, sheet_id, row_pos) AS id_venda FROM contracts

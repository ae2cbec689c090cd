SELECT sheet_id, row_pos, sold AS data_venda, valor FROM billing

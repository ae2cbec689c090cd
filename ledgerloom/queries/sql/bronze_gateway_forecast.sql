SELECT sheet_id, row_pos, settled::VARCHAR AS data_venda, valor FROM gateway_series

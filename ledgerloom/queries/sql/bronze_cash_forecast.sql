SELECT sheet_id, row_pos, nome, sold AS data_venda, whole_text(mes) AS mes, whole_text(ano) AS ano, valor_receita
FROM entries

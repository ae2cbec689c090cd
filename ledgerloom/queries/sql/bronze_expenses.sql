SELECT sheet_id, row_pos, col_pos, origem, ano, nome_despesa, mes, valor FROM expense_cells WHERE origem IS NOT NULL

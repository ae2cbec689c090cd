SELECT row_number() OVER (ORDER BY nome_despesa NULLS FIRST, sheet_id, row_pos, col_pos) - 1 AS id_despesa, origem,
       coalesce(categoria, 'Despesas Administrativas') AS categoria, nome_despesa, amount AS valor,
       day_key(booked) AS id_data
FROM expenses LEFT JOIN expense_rules USING (nome_despesa)

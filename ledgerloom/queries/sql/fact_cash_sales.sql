SELECT row_number() OVER (ORDER BY sold NULLS FIRST, nome NULLS FIRST, sheet_id, row_pos) AS id_venda, id_cliente,
       day_key(sold) AS id_data, amount AS valor_venda
FROM cash_sales LEFT JOIN dim_customer ON nome = nome_cliente

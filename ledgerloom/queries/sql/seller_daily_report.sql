SELECT id_vendedor, id_data, total_vendas, valor_total, valor_parcela, nome_vendedor
FROM fact_seller_daily LEFT JOIN dim_seller USING (id_vendedor)

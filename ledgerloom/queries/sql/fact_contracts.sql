SELECT id_venda, branch_id, id_cliente, tipo_produto, id_vendedor, n AS num_parcelas, instalment AS valor_parcela,
       total AS valor_total, day_key(paid) AS data_primeira_parcela, day_key(last_due) AS data_ultima_parcela
FROM (SELECT *, CASE WHEN n BETWEEN -200000 AND 200000 THEN paid + to_months(n - 1) END AS last_due
      FROM numbered_contracts)
LEFT JOIN dim_customer ON nome = nome_cliente
LEFT JOIN dim_seller ON vendedor = nome_vendedor

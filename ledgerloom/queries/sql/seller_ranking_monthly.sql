SELECT *, (dense_rank() OVER (PARTITION BY id_data ORDER BY valor_parcelas_total DESC NULLS LAST))::INTEGER AS ranking
FROM (SELECT id_vendedor, month_key(paid) AS id_data, count(*) AS total_vendas,
             try_cast(sum(total) AS DECIMAL(18, 2)) AS valor_parcelas_total
      FROM sold_contracts GROUP BY ALL)

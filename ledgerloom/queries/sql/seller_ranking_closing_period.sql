SELECT *, (dense_rank() OVER (PARTITION BY id_data ORDER BY valor_total DESC NULLS LAST))::INTEGER AS ranking
FROM (SELECT id_vendedor, strftime(last_day(paid), '%Y%m%d')::INTEGER AS id_data, count(*) AS total_vendas,
             try_cast(sum(total) AS DECIMAL(18, 2)) AS valor_total
      FROM sold_contracts WHERE paid >= last_day(paid) - 9 GROUP BY ALL)

SELECT id_vendedor, day_key(paid) AS id_data, instalment AS valor_parcela, count(*) AS total_vendas,
       try_cast(sum(total) AS DECIMAL(18, 2)) AS valor_total
FROM sold_contracts
GROUP BY ALL

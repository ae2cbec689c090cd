SELECT row_number() OVER (ORDER BY vendedor NULLS FIRST) - 1 AS id_vendedor, vendedor AS nome_vendedor
FROM contract_rows
GROUP BY vendedor

SELECT row_number() OVER (ORDER BY nome NULLS FIRST) - 1 AS id_cliente, nome AS nome_cliente,
       min(whatsapp) AS whatsapp, max(empresa) AS empresa
FROM buyers
GROUP BY nome

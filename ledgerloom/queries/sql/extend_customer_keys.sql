SELECT row_number() OVER (ORDER BY first_load, nome_cliente NULLS FIRST) - 1 AS id_cliente, *
FROM (
    SELECT nome AS nome_cliente, min(whatsapp) AS whatsapp, max(empresa) AS empresa, min(batch) AS first_load,
           min(batch) = 1 AND (min(whatsapp) IS DISTINCT FROM min(whatsapp) FILTER (batch = 1)
                               OR max(empresa) <> max(empresa) FILTER (batch = 1)) AS updated
    FROM (SELECT *, if(received_at < TIMESTAMP '2025-01-01', 1, 2) AS batch FROM buyers)
    GROUP BY nome
)

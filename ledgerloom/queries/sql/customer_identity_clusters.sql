SELECT nome AS nome_cliente, min(partner) AS cluster_name, count(*) AS cluster_size FROM reachable_names GROUP BY nome

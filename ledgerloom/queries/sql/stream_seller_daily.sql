SELECT vendedor, day_key(paid) AS id_data, count(*) AS total_vendas, sum(total)::DECIMAL(18, 2) AS valor_total,
       count(*) FILTER (received_at::DATE > paid + 1) AS late_vendas
FROM contracts
WHERE in_calendar(paid)
GROUP BY ALL

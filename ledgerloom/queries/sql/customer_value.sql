SELECT nome AS nome_cliente, count(*) FILTER (origem = 'cash') AS cash_sales,
       count(*) FILTER (origem = 'instalment') AS contracts,
       coalesce(sum(amount) FILTER (origem = 'cash'), 0)::DECIMAL(18, 2) AS cash_revenue,
       coalesce(sum(amount) FILTER (origem = 'instalment'), 0)::DECIMAL(18, 2) AS contract_revenue,
       min(sold) AS first_day, max(sold) AS last_day,
       (min(sold - first_sale) FILTER (origem = 'instalment' AND sold >= first_sale))::INTEGER AS days_to_contract
FROM (SELECT *, min(sold) FILTER (origem = 'cash') OVER (PARTITION BY nome) AS first_sale FROM purchases)
WHERE nome IS NOT NULL
GROUP BY nome

SELECT vendedor AS nome_vendedor, year(paid)::INTEGER AS ano, month(paid)::INTEGER AS mes,
       quarter(paid)::INTEGER AS trimestre, nome_mes, count(*) AS total_vendas,
       sum(total)::DECIMAL(18, 2) AS valor_total, count(DISTINCT paid) AS selling_days
FROM contracts JOIN dim_calendar ON paid = data
WHERE vendedor IS NOT NULL
GROUP BY ALL

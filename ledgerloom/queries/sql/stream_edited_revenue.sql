SELECT branch_id, month_key(paid) AS id_data, count(*) AS total_vendas,
       coalesce(sum(total), 0)::DECIMAL(18, 2) AS receita_total
FROM surviving_contracts
WHERE in_calendar(paid)
GROUP BY ALL

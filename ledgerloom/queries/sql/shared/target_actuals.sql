SELECT target.*, count(*) FILTER (sale.id_data = target.id_data) AS on_first_day,
       count(*) FILTER (sale.id_data // 100 = target.id_data // 100) AS in_month,
       count(*) FILTER (sale.id_data // 100 <= target.id_data // 100) AS in_year
FROM fact_targets AS target
LEFT JOIN (SELECT 'cash' AS origem, branch_id, day_key(sold) AS id_data FROM cash_sales
           UNION ALL
           SELECT 'instalment', branch_id, day_key(paid) FROM contracts) AS sale
    ON sale.origem = target.origem AND sale.branch_id = target.branch_id
    AND sale.id_data // 10000 = target.id_data // 10000
GROUP BY ALL

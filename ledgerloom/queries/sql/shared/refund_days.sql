SELECT *, dense_rank() OVER (ORDER BY branch_id, nome, valor) AS claim,
       row_number() OVER (PARTITION BY branch_id, nome, valor ORDER BY sold) AS place
FROM (SELECT branch_id, nome, abs(amount) AS valor, sold, count(*) FILTER (amount < 0) AS refunds,
             count(*) FILTER (amount > 0) AS sales
      FROM cash_sales WHERE in_calendar(sold) GROUP BY ALL)

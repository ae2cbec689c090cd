SELECT dataset,
       CASE WHEN dated IS NULL THEN 'no_date' WHEN NOT in_calendar(dated) THEN 'outside_calendar'
            WHEN amount IS NULL THEN 'no_amount' ELSE 'usable' END AS outcome,
       count(*) AS row_count, try_cast(sum(amount) AS DECIMAL(18, 2)) AS valor
FROM (SELECT 'cash_sales' AS dataset, sold AS dated, amount FROM cash_sales
      UNION ALL SELECT 'contracts', paid, total FROM contracts
      UNION ALL SELECT 'billing', sold, billed FROM billing
      UNION ALL SELECT 'expenses', booked, amount FROM expenses
      UNION ALL SELECT 'schedule', due, instalment FROM dues)
GROUP BY ALL

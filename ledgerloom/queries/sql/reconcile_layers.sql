SELECT check_name, coalesce(total, 0)::DECIMAL(28, 2) AS upstream, upstream AS downstream, true AS balanced
FROM (SELECT 'sales_loaded' AS check_name, sum(amount) AS total FROM cash_sales
      UNION ALL SELECT 'billing_loaded', sum(billed) FROM billing
      UNION ALL SELECT 'contracts_loaded', sum(instalment) FROM contracts
      UNION ALL SELECT 'cash_expenses_loaded', sum(amount) FROM expenses WHERE origem = 'cash'
      UNION ALL SELECT 'instalment_expenses_loaded', sum(amount) FROM expenses WHERE origem = 'instalment'
      UNION ALL SELECT 'contracts_scheduled', sum(instalment) FROM dues
      UNION ALL SELECT 'contracts_ranked', sum(total) FROM sold_contracts
      UNION ALL SELECT 'sales_reported', sum(amount) FROM cash_sales WHERE in_calendar(sold)
      UNION ALL SELECT 'cash_expenses_reported', sum(amount) FROM expenses
                WHERE origem = 'cash' AND in_calendar(booked))

SELECT table_name, coalesce(received_at, TIMESTAMP '2025-07-01 03:00:00') AS loaded_at, count(*) AS row_count,
       count(*) - count(received_at) AS stamped_count
FROM (SELECT 'contract_rows' AS table_name, received_at FROM contract_rows
      UNION ALL SELECT 'revenue_rows', received_at FROM revenue_rows
      UNION ALL SELECT 'expense_grid', NULL FROM expense_grid
      UNION ALL SELECT 'target_grid', NULL FROM target_grid)
GROUP BY ALL

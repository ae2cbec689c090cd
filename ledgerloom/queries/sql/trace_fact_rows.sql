SELECT * EXCLUDE (dated, valor), CASE WHEN in_calendar(dated) THEN month_key(dated) END AS id_data, valor
FROM (SELECT 'fact_cash_sales' AS table_name,
             row_number() OVER (ORDER BY sold NULLS FIRST, nome NULLS FIRST, sheet_id, row_pos) AS fact_id,
             sheet_id, row_pos, NULL::INTEGER AS col_pos, branch_id, 'cash' AS origem, sold AS dated, amount AS valor
      FROM cash_sales
      UNION ALL
      SELECT 'fact_contracts', id_venda, sheet_id, row_pos, NULL, branch_id, 'instalment', paid, total
      FROM numbered_contracts
      UNION ALL
      SELECT 'fact_gateway_billing', row_number() OVER (ORDER BY sold NULLS FIRST, sheet_id, row_pos) - 1,
             sheet_id, row_pos, NULL, branch_id, 'instalment', sold, billed
      FROM billing
      UNION ALL
      SELECT 'fact_expenses', row_number() OVER (ORDER BY nome_despesa NULLS FIRST, sheet_id, row_pos, col_pos) - 1,
             sheet_id, row_pos, col_pos, branch_id, origem, booked, amount
      FROM expenses)

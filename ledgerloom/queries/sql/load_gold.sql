SELECT table_name, row_count, try_cast(total AS DECIMAL(18, 2)) AS control_total
FROM (SELECT 'pnl_monthly_cash' AS table_name, count(*) AS row_count, sum(lucro) AS total FROM pnl_monthly_cash
      UNION ALL SELECT 'pnl_monthly_instalment', count(*), sum(lucro) FROM pnl_monthly_instalment
      UNION ALL SELECT 'pnl_monthly_consolidated', count(*), sum(lucro) FROM pnl_monthly_consolidated
      UNION ALL SELECT 'pnl_annual_cash', count(*), sum(lucro) FROM pnl_annual_cash
      UNION ALL SELECT 'pnl_annual_instalment', count(*), sum(lucro) FROM pnl_annual_instalment
      UNION ALL SELECT 'expense_statement', count(*), sum(valor) FROM expense_statement
      UNION ALL SELECT 'seller_ranking_monthly', count(*), sum(valor_parcelas_total) FROM seller_ranking_monthly
      UNION ALL SELECT 'seller_ranking_month_end', count(*), sum(valor_total) FROM seller_ranking_month_end
      UNION ALL SELECT 'seller_daily_report', count(*), sum(valor_total) FROM seller_daily_report
      UNION ALL SELECT 'forecast_cash', count(*), sum(valor_receita_estimativa) FROM forecast_cash
      UNION ALL SELECT 'forecast_gateway', count(*), sum(valor_receita_estimativa) FROM forecast_gateway
      UNION ALL SELECT 'target_attainment_instalment', count(*), NULL FROM target_attainment_instalment
      UNION ALL SELECT 'target_attainment_cash', count(*), NULL FROM target_attainment_cash)

SELECT table_name, row_count, try_cast(total AS DECIMAL(18, 2)) AS control_total
FROM (SELECT 'dim_customer' AS table_name, count(*) AS row_count, NULL AS total FROM dim_customer
      UNION ALL SELECT 'dim_seller', count(*), NULL FROM dim_seller
      UNION ALL SELECT 'dim_calendar', count(*), NULL FROM dim_calendar
      UNION ALL SELECT 'fact_expenses', count(*), sum(valor) FROM fact_expenses
      UNION ALL SELECT 'fact_gateway_billing', count(*), sum(valor_faturado) FROM fact_gateway_billing
      UNION ALL SELECT 'fact_cash_sales', count(*), sum(valor_venda) FROM fact_cash_sales
      UNION ALL SELECT 'fact_contracts', count(*), sum(valor_total) FROM fact_contracts
      UNION ALL SELECT 'fact_seller_daily', count(*), sum(valor_total) FROM fact_seller_daily
      UNION ALL SELECT 'payment_schedule', count(*), sum(valor) FROM payment_schedule
      UNION ALL SELECT 'fact_targets_cash', count(*), NULL FROM fact_targets WHERE origem = 'cash'
      UNION ALL SELECT 'fact_targets_instalment', count(*), NULL FROM fact_targets WHERE origem = 'instalment'
      UNION ALL SELECT 'fact_cash_forecast', count(*), sum(valor_receita_estimativa) FROM forecast_cash
      UNION ALL SELECT 'fact_gateway_forecast', count(*), sum(valor_receita_estimativa) FROM forecast_gateway)

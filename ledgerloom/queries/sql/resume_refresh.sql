SELECT table_name, if(table_name = 'payment_schedule', 2, 1) AS attempt, row_count, control_total
FROM transform_silver
WHERE table_name IN ('dim_customer', 'dim_seller', 'fact_contracts', 'fact_seller_daily', 'payment_schedule')
UNION ALL
SELECT 'seller_ranking_monthly', 2, count(*), sum(valor_parcelas_total)::DECIMAL(18, 2) FROM seller_ranking_monthly

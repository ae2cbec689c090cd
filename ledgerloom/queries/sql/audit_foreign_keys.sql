WITH facts AS (
    SELECT 'fact_cash_sales.id_data' AS relation, 'day' AS target, id_data::BIGINT AS id FROM fact_cash_sales
    UNION ALL SELECT 'fact_contracts.data_primeira_parcela', 'day', data_primeira_parcela FROM fact_contracts
    UNION ALL SELECT 'fact_expenses.id_data', 'day', id_data FROM fact_expenses
    UNION ALL SELECT 'fact_gateway_billing.id_data', 'day', id_data FROM fact_gateway_billing
    UNION ALL SELECT 'payment_schedule.id_data', 'day', id_data FROM payment_schedule
    UNION ALL SELECT 'fact_cash_sales.id_cliente', 'customer', id_cliente FROM fact_cash_sales
    UNION ALL SELECT 'fact_contracts.id_cliente', 'customer', id_cliente FROM fact_contracts
    UNION ALL SELECT 'fact_contracts.id_vendedor', 'seller', id_vendedor FROM fact_contracts
), known AS (
    SELECT 'day' AS target, id_data::BIGINT AS id, true AS found FROM dim_calendar
    UNION ALL SELECT 'customer', id_cliente, true FROM dim_customer
    UNION ALL SELECT 'seller', id_vendedor, true FROM dim_seller
), relations AS (
    SELECT unnest(['fact_cash_sales.id_data', 'fact_contracts.data_primeira_parcela', 'fact_expenses.id_data',
                   'fact_gateway_billing.id_data', 'payment_schedule.id_data', 'fact_cash_sales.id_cliente',
                   'fact_contracts.id_cliente', 'fact_contracts.id_vendedor']) AS relation
)
SELECT relation, count(target) AS row_count, count(target) - count(id) AS null_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys, min(orphan) AS lowest_orphan, max(orphan) AS highest_orphan
FROM relations
LEFT JOIN (SELECT *, if(found, NULL, id) AS orphan FROM facts LEFT JOIN known USING (target, id)) USING (relation)
GROUP BY relation

SELECT table_name, column_name,
       CASE WHEN column_name LIKE 'valor%' THEN 'decimal(18,2)' WHEN column_name LIKE '%data%' THEN 'int'
            WHEN column_name = 'tipo_produto' THEN 'string' ELSE 'bigint' END AS data_type,
       row_count, row_count - filled AS null_count
FROM (SELECT 'fact_cash_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_cash_sales
      UNION ALL BY NAME
      SELECT 'fact_contracts' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_contracts)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))

WITH days AS (SELECT sum(valor_total) AS valor_total FROM fact_seller_daily GROUP BY id_vendedor, id_data)
SELECT stage,
       if(stage < 4, 'vendedor string, id_data int, total_vendas bigint, valor_total decimal(18,2)',
          'vendedor string, id_data int, total_vendas int, valor_total decimal(18,2), valor_parcela decimal(18,2)')
           AS table_schema,
       row_count, control_total::DECIMAL(18, 2) AS control_total
FROM (SELECT 1 AS stage, 0 AS row_count, NULL AS control_total
      UNION ALL SELECT unnest([2, 3]), count(*), sum(valor_total) FROM days
      UNION ALL SELECT 4, count(*), sum(valor_total) FROM fact_seller_daily)

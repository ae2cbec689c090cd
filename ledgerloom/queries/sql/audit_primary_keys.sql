SELECT *, count(*) AS row_count, if(owner_id IS NULL OR id_data IS NULL, 'null', 'repeated') AS problem
FROM (SELECT 'seller_daily' AS check_name, id_vendedor AS owner_id, id_data FROM fact_seller_daily
      UNION ALL SELECT 'schedule', id_venda, id_data FROM payment_schedule
      UNION ALL SELECT 'targets', branch_id, day_key(data_meta) FROM bronze_targets WHERE data_meta IS NOT NULL
      UNION ALL SELECT 'estimates', branch_id, day_key(sold) FROM entries WHERE nome = 'Estimativa')
GROUP BY check_name, owner_id, id_data
HAVING count(*) > 1 OR owner_id IS NULL OR id_data IS NULL

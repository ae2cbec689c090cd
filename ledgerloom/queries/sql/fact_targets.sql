SELECT sheet_id, row_pos, origem, branch_id, day_key(data_meta) AS id_data,
       one AS meta_vendas_1_cum, two AS meta_vendas_2_cum,
       one - if(mes = 1, 0, lag(one, 1, 0) OVER sheet) AS meta_vendas_1_mes,
       two - if(mes = 1, 0, lag(two, 1, 0) OVER sheet) AS meta_vendas_2_mes
FROM (SELECT *, 'cash' AS origem, meta_1_cash AS one, meta_2_cash AS two FROM bronze_targets
      UNION ALL
      SELECT *, 'instalment', meta_1_instalment, meta_2_instalment FROM bronze_targets)
WHERE data_meta IS NOT NULL
WINDOW sheet AS (PARTITION BY sheet_id, origem ORDER BY data_meta, row_pos)

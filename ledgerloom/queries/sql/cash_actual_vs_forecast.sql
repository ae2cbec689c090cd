SELECT *, (actual - estimated)::DECIMAL(18, 2) AS difference, actual::DOUBLE / nullif(estimated, 0) AS attainment,
       if(id_data <= 20250501, 'realizada', 'estimada') AS sinal
FROM (SELECT branch_id, month_key(sold) AS id_data,
             (sum(amount) FILTER (nome IS DISTINCT FROM 'Estimativa'))::DECIMAL(18, 2) AS actual,
             (sum(amount) FILTER (nome = 'Estimativa'))::DECIMAL(18, 2) AS estimated
      FROM entries WHERE in_calendar(sold) GROUP BY ALL)

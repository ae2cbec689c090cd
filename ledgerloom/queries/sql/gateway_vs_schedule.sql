SELECT branch_id, id_data, coalesce(owed, 0)::DECIMAL(18, 2) AS amount_due,
       coalesce(charged, 0)::DECIMAL(18, 2) AS amount_billed,
       CASE WHEN scheduled AND invoiced THEN 'both' WHEN scheduled THEN 'schedule_only' ELSE 'billing_only' END
           AS presence,
       (amount_billed - amount_due)::DECIMAL(18, 2) AS difference,
       (sum(difference) OVER (PARTITION BY branch_id, id_data // 10000 ORDER BY id_data))::DECIMAL(18, 2)
           AS difference_ytd
FROM (SELECT branch_id, month_key(due) AS id_data, sum(instalment) AS owed, true AS scheduled
      FROM dues WHERE in_calendar(due) GROUP BY ALL)
FULL JOIN (SELECT branch_id, month_key(sold) AS id_data, sum(billed) AS charged, true AS invoiced
           FROM billing WHERE in_calendar(sold) GROUP BY ALL) USING (branch_id, id_data)

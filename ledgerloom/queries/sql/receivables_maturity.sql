SELECT branch_id, CASE WHEN ahead > 24 THEN 25 WHEN ahead > 12 THEN 13 WHEN ahead > 6 THEN 7 WHEN ahead > 3 THEN 4
                       ELSE 1 END AS from_month,
       CASE from_month WHEN 1 THEN 3 WHEN 4 THEN 6 WHEN 7 THEN 12 WHEN 13 THEN 24 END AS to_month,
       count(*) AS instalments, coalesce(sum(instalment), 0)::DECIMAL(18, 2) AS outstanding,
       outstanding::DOUBLE / nullif(sum(outstanding) OVER (PARTITION BY branch_id), 0) AS share
FROM (SELECT *, date_diff('month', DATE '2025-05-31', due) AS ahead FROM dues)
WHERE paid <= DATE '2025-05-31' AND due > DATE '2025-05-31'
GROUP BY branch_id, from_month

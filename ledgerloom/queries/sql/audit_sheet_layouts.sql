SELECT 'expenses' AS sheet_kind, sheet_id, count(*) AS row_count,
       CASE WHEN any_value(header[1]) IS DISTINCT FROM 'DESPESAS' THEN 'bad_header'
            WHEN any_value(marker) IS NULL THEN 'no_marker'
            WHEN count(*) FILTER (row_pos = marker + 3 AND cells[1] = 'DESPESAS') = 0 THEN 'shifted'
            WHEN any_value(named_months) IS DISTINCT FROM range(1, 13) THEN 'bad_months'
            ELSE 'ok' END AS status
FROM expense_rows
LEFT JOIN (SELECT sheet_id, list(month_no ORDER BY month_no) AS named_months
           FROM expense_cells JOIN month_labels USING (mes) WHERE row_pos = 1 GROUP BY ALL) USING (sheet_id)
GROUP BY sheet_id
UNION ALL
SELECT 'targets', sheet_id, count(*),
       CASE WHEN len(any_value(named)) IS DISTINCT FROM 6 THEN 'bad_header'
            WHEN any_value(ano) NOT BETWEEN 1 AND 9999 THEN 'no_year'
            WHEN list(numbers[2] ORDER BY row_pos) FILTER (row_pos >= 3 AND row_pos < footer)
                 IS DISTINCT FROM range(1, 13) THEN 'bad_months'
            ELSE 'ok' END
FROM target_values
GROUP BY sheet_id

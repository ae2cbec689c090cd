SELECT sheet_id, unit AS origem, col_pos, mes,
       max(amount) FILTER (row_pos = if(unit = 'cash', marker, footer)) AS stated,
       coalesce(sum(amount) FILTER (cell.origem = unit), 0)::DECIMAL(18, 2) AS computed,
       (stated - computed)::DECIMAL(18, 2) AS difference, coalesce(difference = 0, false) AS balanced
FROM (SELECT *, unnest(['cash', 'instalment']) AS unit FROM expense_cells) AS cell
GROUP BY sheet_id, unit, col_pos, mes

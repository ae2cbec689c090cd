SELECT *, max(cells) FILTER (row_pos = 1) OVER sheet AS header,
       min(row_pos) FILTER (row_pos >= 2 AND cells[1] LIKE '%TOTAL%') OVER sheet AS marker,
       max(row_pos) OVER sheet AS footer
FROM expense_grid
WINDOW sheet AS (PARTITION BY sheet_id)

SELECT *, max(cells) FILTER (row_pos = 2) OVER sheet AS header,
       max(cells) FILTER (row_pos = 3) OVER sheet AS first_row,
       max(row_pos) OVER sheet AS footer
FROM target_grid
WINDOW sheet AS (PARTITION BY sheet_id)

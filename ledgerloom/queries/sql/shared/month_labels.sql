SELECT mes, month(data) AS month_no
FROM (SELECT DISTINCT mes FROM expense_cells)
JOIN dim_calendar ON starts_with(regexp_replace(lower(mes), '^[\s\pZ]+', ''), nome_mes)
WHERE year(data) = 2018 AND day(data) = 1

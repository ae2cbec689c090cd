SELECT *, CASE WHEN ano BETWEEN 1 AND 9999 THEN make_date(ano, month_no, 1) END AS booked
FROM expense_cells LEFT JOIN month_labels USING (mes)
WHERE origem IS NOT NULL

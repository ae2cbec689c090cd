SELECT sheet_id, branch_id, 'cash' AS origem, nome, sold, amount, received_at FROM cash_sales WHERE in_calendar(sold)
UNION ALL
SELECT sheet_id, branch_id, 'instalment', nome, paid, total, received_at FROM contracts WHERE in_calendar(paid)

SELECT nome, whatsapp, 'instalment' AS empresa, received_at FROM contract_rows
UNION ALL
SELECT nome, NULL, 'cash', received_at FROM cash_sales

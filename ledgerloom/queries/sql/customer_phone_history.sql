SELECT nome AS nome_cliente, (row_number() OVER customer)::INTEGER AS version_no, phone, paid AS valid_from,
       lead(paid) OVER customer AS valid_to
FROM (SELECT * FROM (SELECT nome, paid, min(phone) AS phone FROM contract_phones WHERE paid IS NOT NULL GROUP BY ALL)
      QUALIFY phone IS DISTINCT FROM lag(phone) OVER (PARTITION BY nome ORDER BY paid))
WINDOW customer AS (PARTITION BY nome ORDER BY paid)

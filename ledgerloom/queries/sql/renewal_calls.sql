SELECT nome AS nome_cliente, month_key(last_due) AS last_month, open_contracts, monthly_payment, phone, vendedor
FROM (
    SELECT nome, max(ends) AS last_due, count(*) FILTER (ends > DATE '2025-05-31') AS open_contracts,
           (sum(instalment) FILTER (ends > DATE '2025-05-31'))::DECIMAL(18, 2) AS monthly_payment,
           last(phone ORDER BY paid, phone) FILTER (phone IS NOT NULL) AS phone,
           last(vendedor ORDER BY paid, vendedor) FILTER (vendedor IS NOT NULL) AS vendedor
    FROM numbered_contracts
    JOIN (SELECT id_venda, max(due) AS ends FROM dues GROUP BY id_venda) USING (id_venda)
    LEFT JOIN (SELECT sheet_id, row_pos, phone FROM contract_phones) USING (sheet_id, row_pos)
    WHERE nome IS NOT NULL
    GROUP BY nome
)
WHERE last_due BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'

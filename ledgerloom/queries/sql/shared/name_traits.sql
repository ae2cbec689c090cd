SELECT nome, 'name ' || folded_form(nome) AS trait FROM contract_rows WHERE nome IS NOT NULL
UNION ALL
SELECT nome, 'phone ' || phone FROM contract_phones

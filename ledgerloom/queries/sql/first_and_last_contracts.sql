SELECT row_number() OVER (ORDER BY paid, nome NULLS FIRST, sheet_id, row_pos) AS ledger_pos, sheet_id, row_pos,
       day_key(paid) AS id_data, nome, total AS valor_total
FROM contracts
WHERE paid IS NOT NULL
QUALIFY ledger_pos <= 10 OR ledger_pos > count(*) OVER () - 10

WITH states AS (
    SELECT *, CASE WHEN edit_kind IS DISTINCT FROM 'delete'
                   THEN (branch_id, paid, tipo_produto, nome, whatsapp, vendedor, n, instalment) END AS state
    FROM contract_versions
    WHERE edit_id IS NULL OR edit_kind IN ('upsert', 'delete')
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sheet_id, row_pos ORDER BY edited_at NULLS FIRST, edit_id)
)
SELECT sheet_id, row_pos, (count(state) OVER timeline)::INTEGER AS version_no, branch_id, day_key(paid) AS id_data,
       tipo_produto, nome, whatsapp, vendedor, n AS num_parcelas, instalment AS valor_parcela, edit_id,
       edited_at AS valid_from, lead(edited_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY sheet_id, row_pos ORDER BY edited_at NULLS FIRST, edit_id)
QUALIFY state IS NOT NULL

SELECT * FROM contract_versions
WHERE edit_id IS NULL OR edit_kind IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY sheet_id, row_pos ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
    AND edit_kind IS DISTINCT FROM 'delete'

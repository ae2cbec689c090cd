SELECT * FROM contract_versions WHERE edit_id IS NULL

WITH compared AS (
    SELECT coalesce(old.branch_id, edit.branch_id) AS branch_id, new.branch_id AS new_branch,
           old.total AS old_total, new.total AS new_total,
           CASE WHEN old.sheet_id IS NULL THEN if(new.sheet_id IS NULL, 'none', 'added')
                WHEN new.sheet_id IS NULL THEN 'deleted'
                WHEN old.branch_id <> new.branch_id THEN 'moved_out'
                WHEN (old.paid, old.n, old.instalment)
                     IS DISTINCT FROM (new.paid, new.n, new.instalment) THEN 'terms_changed'
                WHEN (old.tipo_produto, old.nome, old.whatsapp, old.vendedor)
                     IS DISTINCT FROM (new.tipo_produto, new.nome, new.whatsapp, new.vendedor) THEN 'details_changed'
                ELSE 'none' END AS effect
    FROM (SELECT sheet_id, row_pos, last(branch_id ORDER BY edited_at, edit_id) AS branch_id
          FROM contract_edits WHERE edit_kind IN ('upsert', 'delete') GROUP BY sheet_id, row_pos) AS edit
    LEFT JOIN contracts AS old ON (old.sheet_id, old.row_pos) = (edit.sheet_id, edit.row_pos)
    LEFT JOIN surviving_contracts AS new ON (new.sheet_id, new.row_pos) = (edit.sheet_id, edit.row_pos)
)
SELECT branch_id, effect, count(*) AS contracts, coalesce(sum(old_total), 0)::DECIMAL(18, 2) AS value_before,
       coalesce(sum(new_total), 0)::DECIMAL(18, 2) AS value_after
FROM (SELECT branch_id, effect, old_total, if(effect = 'moved_out', NULL, new_total) AS new_total FROM compared
      UNION ALL SELECT new_branch, 'moved_in', NULL, new_total FROM compared WHERE effect = 'moved_out')
GROUP BY ALL

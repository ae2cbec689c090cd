SELECT branch_id, ano::INTEGER AS ano, count(*) FILTER (kind = 'cash') AS revenue,
       count(*) FILTER (kind = 'instalment') AS contracts, count(*) FILTER (kind = 'expenses') AS expenses,
       count(*) FILTER (kind = 'targets') AS targets,
       concat_ws(',', if(revenue = 0, 'revenue', NULL), if(contracts = 0, 'contracts', NULL),
                 if(expenses = 0, 'expenses', NULL), if(targets = 0, 'targets', NULL)) AS missing
FROM (
    SELECT kind, sheet_id, branch_id, ano
    FROM (SELECT origem AS kind, sheet_id, branch_id, year(sold) AS ano FROM purchases
          UNION ALL SELECT 'expenses', sheet_id, branch_id, coalesce(ano, 2025)
                    FROM expense_rows WHERE header[1] = 'DESPESAS' AND marker IS NOT NULL
          UNION ALL SELECT 'targets', sheet_id, branch_id, ano FROM bronze_targets WHERE data_meta IS NOT NULL)
    GROUP BY kind, sheet_id, branch_id, ano
    QUALIFY row_number() OVER (PARTITION BY kind, sheet_id ORDER BY count(*) DESC, ano DESC, branch_id DESC) = 1
)
GROUP BY branch_id, ano

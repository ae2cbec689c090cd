SELECT * FROM (
    SELECT sheet_id, row_pos, branch_id,
           unnest([CASE WHEN nome IS NULL THEN 'no_name' END,
                   CASE WHEN sold IS NULL THEN 'bad_day' WHEN NOT in_calendar(sold) THEN 'outside_calendar' END,
                   CASE WHEN coalesce(whole_text(mes), -1) <> month(sold) OR coalesce(whole_text(ano), -1) <> year(sold)
                        THEN 'period_mismatch' END,
                   CASE WHEN amount IS NULL THEN 'bad_amount' END,
                   CASE WHEN valor IS NOT NULL AND billed IS NULL THEN 'bad_billing' END]) AS reason
    FROM entries
) WHERE reason IS NOT NULL
UNION ALL
SELECT sheet_id, row_pos, branch_id, 'dropped'
FROM revenue_rows
WHERE (data_venda IS NULL OR mes IS NULL) AND coalesce(nome, valor_receita) IS NOT NULL

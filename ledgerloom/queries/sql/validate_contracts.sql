SELECT * FROM (
    SELECT sheet_id, row_pos, branch_id,
           unnest([CASE WHEN nome IS NULL THEN 'no_name' END,
                   CASE WHEN vendedor IS NULL THEN 'no_seller' END,
                   CASE WHEN paid IS NULL THEN 'no_day' WHEN NOT in_calendar(paid) THEN 'outside_calendar' END,
                   CASE WHEN n IS NULL OR n < 1 THEN 'bad_count' END,
                   CASE WHEN instalment IS NULL OR instalment <= 0 THEN 'bad_instalment' END]) AS reason
    FROM contracts
) WHERE reason IS NOT NULL

SELECT sheet_id, row_pos, branch_id, ano, numbers[2] AS mes, numbers[3] AS meta_1_cash, numbers[4] AS meta_2_cash,
       numbers[5] AS meta_1_instalment, numbers[6] AS meta_2_instalment,
       CASE WHEN ano BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12 THEN make_date(ano, mes, 1) END AS data_meta
FROM target_values
WHERE len(named) = 6 AND row_pos >= 3 AND row_pos < footer

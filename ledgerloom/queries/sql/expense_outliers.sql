SELECT sheet_id, row_pos, col_pos, origem, nome_despesa, day_key(booked) AS id_data, amount AS valor,
       (median(amount::DECIMAL(20, 3)) OVER line)::DOUBLE AS median_valor
FROM expenses
WHERE booked IS NOT NULL AND amount > 0
WINDOW line AS (PARTITION BY sheet_id, row_pos)
QUALIFY count(*) OVER line >= 5 AND amount >= 5 * median(amount::DECIMAL(20, 3)) OVER line

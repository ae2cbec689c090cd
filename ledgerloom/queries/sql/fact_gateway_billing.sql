SELECT row_number() OVER (ORDER BY sold NULLS FIRST, sheet_id, row_pos) - 1 AS id_faturamento,
       month_key(sold) AS id_data, billed AS valor_faturado
FROM billing

SELECT sheet_id, row_pos, place, valor, typed AS settled FROM gateway_rows WHERE place = 1
UNION ALL
SELECT this.sheet_id, this.row_pos, this.place, this.valor,
       CASE WHEN this.data_venda IS NOT NULL THEN this.typed
            WHEN this.place = 2 THEN above.settled
            WHEN above.settled < DATE '9999-12-01' THEN (above.settled + INTERVAL 1 MONTH)::DATE END
FROM gateway_series AS above
JOIN gateway_rows AS this ON this.sheet_id = above.sheet_id AND this.place = above.place + 1

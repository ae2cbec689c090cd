SELECT branch_id, nome, valor, day_key(sold) AS id_data, refunds, -balance AS unmatched
FROM refund_days JOIN refund_balances USING (claim, place)
WHERE balance < 0

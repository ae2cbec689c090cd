SELECT branch_id, month_key(due) AS id_data, count(*) AS instalments,
       coalesce(sum(instalment), 0)::DECIMAL(18, 2) AS parcelamentos_receber
FROM dues
WHERE in_calendar(due)
  AND id_venda IN (SELECT min(id_venda) FROM numbered_contracts
                   GROUP BY branch_id, nome, paid, tipo_produto, vendedor, n, instalment)
GROUP BY ALL

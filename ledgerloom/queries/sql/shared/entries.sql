SELECT *, day_text(data_venda) AS sold, money_text(valor_receita) AS amount, money_text(valor) AS billed
FROM revenue_rows
WHERE data_venda IS NOT NULL AND mes IS NOT NULL

SELECT table_name, column_name, regexp_replace(regexp_replace(text, '[\pL\pM]+', 'A', 'g'), '\d+', '9', 'g') AS shape,
       count(*) AS cells, min(text) AS example
FROM (SELECT 'revenue_rows' AS table_name, 'data_venda' AS column_name, data_venda AS text
      FROM revenue_rows WHERE day_text(data_venda) IS NULL
      UNION ALL SELECT 'revenue_rows', 'mes', mes FROM revenue_rows WHERE whole_text(mes) IS NULL
      UNION ALL SELECT 'revenue_rows', 'ano', ano FROM revenue_rows WHERE whole_text(ano) IS NULL
      UNION ALL SELECT 'revenue_rows', 'valor_receita', valor_receita
                FROM revenue_rows WHERE money_text(valor_receita) IS NULL
      UNION ALL SELECT 'revenue_rows', 'valor', valor FROM revenue_rows WHERE money_text(valor) IS NULL
      UNION ALL SELECT 'contract_rows', 'valor_texto', valor_texto
                FROM contract_rows WHERE money_text(valor_texto) IS NULL
      UNION ALL SELECT 'expense_grid', 'mes', mes
                FROM expense_cells LEFT JOIN month_labels USING (mes) WHERE row_pos = 1 AND month_no IS NULL
      UNION ALL SELECT 'expense_grid', 'valor', valor FROM expenses WHERE amount IS NULL)
WHERE text IS NOT NULL
GROUP BY ALL

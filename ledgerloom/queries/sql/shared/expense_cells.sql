SELECT sheet_id, row_pos, branch_id, marker, footer, col_pos::INTEGER AS col_pos, coalesce(ano, 2025) AS ano,
       CASE WHEN row_pos BETWEEN 2 AND marker - 1 THEN 'cash'
            WHEN row_pos BETWEEN marker + 4 AND footer - 1 THEN 'instalment' END AS origem,
       cells[1] AS nome_despesa, header[col_pos + 1] AS mes, cells[col_pos + 1] AS valor,
       money_text(cells[col_pos + 1]) AS amount
FROM (SELECT *, unnest(range(1, len(header))) AS col_pos FROM expense_rows
      WHERE header[1] = 'DESPESAS' AND marker IS NOT NULL)

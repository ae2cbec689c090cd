SELECT *, coalesce(whole_text(first_row[named[1]]), 0) AS ano,
       [coalesce(whole_text(cells[place]), 0) FOR place IN named] AS numbers
FROM (SELECT *, [place FOR place IN range(1, len(header) + 1) IF header[place] IS NOT NULL] AS named FROM target_rows)

SELECT id_venda, branch_id, instalment, paid,
       CASE WHEN year(paid + to_months(step)) <= 9999 THEN (paid + to_months(step))::DATE END AS due
FROM (SELECT *, unnest(range(n)) AS step FROM numbered_contracts WHERE paid IS NOT NULL AND n >= 1)

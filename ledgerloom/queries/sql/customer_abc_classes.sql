SELECT nome AS nome_cliente, spent::DECIMAL(18, 2) AS receita_total,
       100 * (sum(spent) OVER () - sum(spent) OVER (ORDER BY spent))::DOUBLE / sum(spent) OVER () AS percent_above,
       CASE WHEN percent_above < 80 THEN 'A' WHEN percent_above < 95 THEN 'B' ELSE 'C' END AS classe
FROM (SELECT nome, sum(amount) AS spent FROM purchases WHERE nome IS NOT NULL GROUP BY nome HAVING spent > 0)

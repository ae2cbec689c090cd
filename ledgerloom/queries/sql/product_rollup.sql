SELECT (3 - grouping(ano) - grouping(trimestre) - grouping(tipo_produto))::INTEGER AS nivel, ano, trimestre,
       tipo_produto, count(*) AS total_vendas, count(DISTINCT nome) AS customers,
       sum(total)::DECIMAL(18, 2) AS valor_total
FROM (SELECT *, year(paid)::INTEGER AS ano, quarter(paid)::INTEGER AS trimestre FROM contracts WHERE in_calendar(paid))
GROUP BY ROLLUP (ano, trimestre, tipo_produto)
HAVING count(*) > 0

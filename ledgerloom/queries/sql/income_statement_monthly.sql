SELECT id_data, id_data // 10000 AS ano, id_data // 100 % 100 AS mes, origem, tipo, categoria,
       sum(valor)::DECIMAL(18, 2) AS valor
FROM (SELECT month_key(sold) AS id_data, origem, 'Receita' AS tipo, 'Receita Bruta' AS categoria, amount AS valor
      FROM purchases
      UNION ALL
      SELECT id_data, origem, 'Despesa', categoria, valor FROM fact_expenses JOIN calendar_months USING (id_data))
WHERE valor IS NOT NULL
GROUP BY ALL

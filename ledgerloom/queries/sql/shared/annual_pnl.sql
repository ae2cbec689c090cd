SELECT unit, (id_data // 10000 * 10000 + 101)::INTEGER AS year_key,
       sum(receita_total)::DECIMAL(18, 2) AS receita_total, sum(despesas_total)::DECIMAL(18, 2) AS despesas_total,
       sum(lucro)::DECIMAL(18, 2) AS lucro,
       100 * sum(lucro)::DOUBLE / nullif(sum(receita_total), 0) AS margem_lucro,
       100 * sum(lucro)::DOUBLE / nullif(lag(sum(lucro)) OVER (PARTITION BY unit ORDER BY year_key), 0) - 100
           AS evolucao_lucro
FROM (SELECT 'cash' AS unit, * FROM pnl_monthly_cash
      UNION ALL BY NAME SELECT 'instalment' AS unit, * FROM pnl_monthly_instalment
      UNION ALL BY NAME SELECT 'both' AS unit, * FROM pnl_monthly_consolidated)
GROUP BY unit, year_key

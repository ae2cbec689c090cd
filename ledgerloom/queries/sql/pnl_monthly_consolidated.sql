SELECT *, 100 * lucro::DOUBLE / nullif(receita_total, 0) AS margem_lucro,
       100 * lucro::DOUBLE / nullif(lag(lucro) OVER (ORDER BY id_data), 0) - 100 AS evolucao_lucro
FROM (
    SELECT id_data, (cash.receita_total + coalesce(financed.receita_total, 0))::DECIMAL(18, 2) AS receita_total,
           (cash.despesas_total + coalesce(financed.despesas_total, 0))::DECIMAL(18, 2) AS despesas_total,
           (cash.lucro + coalesce(financed.lucro, 0))::DECIMAL(18, 2) AS lucro
    FROM pnl_monthly_cash AS cash LEFT JOIN pnl_monthly_instalment AS financed USING (id_data)
)

SELECT * EXCLUDE (origem), 0::BIGINT AS vendas_mes, 0::BIGINT AS vendas_cum, 0 AS meta_cum_atingida,
       0 AS meta_mes_atingida
FROM fact_targets
WHERE origem = 'cash'

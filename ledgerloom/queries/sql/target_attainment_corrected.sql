SELECT * EXCLUDE (on_first_day, in_month, in_year), in_month AS vendas_mes, in_year AS vendas_cum,
       if(vendas_cum >= meta_vendas_2_cum, 2, if(vendas_cum >= meta_vendas_1_cum, 1, 0)) AS meta_cum_atingida,
       if(vendas_mes >= meta_vendas_2_mes, 2, if(vendas_mes >= meta_vendas_1_mes, 1, 0)) AS meta_mes_atingida
FROM target_actuals

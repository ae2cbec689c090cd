SELECT day_key(settled) AS id_data, money_text(valor) AS valor_receita_estimativa FROM gateway_series

SELECT *, if(id_data <= 20250531, 'realizada', 'estimada') AS sinal FROM fact_gateway_forecast

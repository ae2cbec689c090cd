SELECT * FROM bronze_cash_forecast WHERE nome IS DISTINCT FROM 'Estimativa'

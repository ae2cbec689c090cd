SELECT * FROM fact_cash_forecast

SELECT * FROM fact_expenses

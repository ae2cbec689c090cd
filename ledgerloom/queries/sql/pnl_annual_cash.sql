SELECT year_key AS id_data, * EXCLUDE (unit, year_key) FROM annual_pnl WHERE unit = 'cash'

SELECT day_key(data) AS id_data, data::DATE AS data,
       ['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro', 'outubro',
        'novembro', 'dezembro'][month(data)] AS nome_mes
FROM generate_series(DATE '2018-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(data)

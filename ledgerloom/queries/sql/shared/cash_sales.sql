SELECT * FROM entries WHERE nome IS DISTINCT FROM 'Estimativa'

CASE WHEN year(:cell) BETWEEN 1 AND 9999 THEN (year(:cell) * 10000 + month(:cell) * 100 + day(:cell))::INTEGER END

SELECT id_data, count(*) AS instalments, sum(valor)::DECIMAL(18, 2) AS valor
FROM payment_schedule
WHERE id_data BETWEEN 20250101 AND 20251231
GROUP BY ALL

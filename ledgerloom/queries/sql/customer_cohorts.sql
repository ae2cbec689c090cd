SELECT cohort, months_since, customers,
       customers / first(customers) OVER (PARTITION BY cohort ORDER BY months_since) AS retention, revenue
FROM (
    SELECT month_key(began) AS cohort, date_diff('month', began, sold)::INTEGER AS months_since,
           count(DISTINCT nome) AS customers, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
    FROM (SELECT *, min(sold) OVER (PARTITION BY nome) AS began FROM purchases WHERE nome IS NOT NULL)
    GROUP BY ALL
)

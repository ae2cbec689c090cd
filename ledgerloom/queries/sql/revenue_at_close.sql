SELECT month_key(sold) AS id_data, origem, coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(18, 2) AS at_close,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS receita_total, count(*) FILTER (late) AS late_sales,
       1 - at_close::DOUBLE / nullif(receita_total, 0) AS late_share
FROM (SELECT *, coalesce(received_at >= last_day(sold) + 2, false) AS late FROM purchases)
GROUP BY id_data, origem

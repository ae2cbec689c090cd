SELECT branch_id, id_data, count(DISTINCT id_venda) AS open_contracts, count(*) AS instalments_left,
       sum(instalment)::DECIMAL(18, 2) AS outstanding
FROM dues JOIN calendar_months ON paid <= last_day(data) AND due > last_day(data)
GROUP BY ALL

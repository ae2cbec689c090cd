SELECT contracts.*, id_vendedor
FROM contracts LEFT JOIN dim_seller ON vendedor = nome_vendedor
WHERE in_calendar(paid)

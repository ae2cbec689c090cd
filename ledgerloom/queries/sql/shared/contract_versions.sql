SELECT *, try_cast(n::DECIMAL(20, 0) * instalment AS DECIMAL(18, 2)) AS total
FROM (
    SELECT *, quantidade_de_vezes AS n,
           CASE WHEN year(data_pagamento) BETWEEN 1 AND 9999 THEN data_pagamento::DATE END AS paid,
           CASE WHEN isfinite(valor_numero) THEN try_cast(valor_numero::VARCHAR AS DECIMAL(18, 2))
                ELSE money_text(valor_texto) END AS instalment
    FROM (SELECT * FROM contract_rows UNION ALL BY NAME SELECT * FROM contract_edits)
)

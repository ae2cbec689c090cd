SELECT sheet_id, row_pos, branch_id, paid AS data_pagamento, nullif(tipo_produto, '') AS tipo_produto,
       nullif(nome, '') AS nome, nullif(whatsapp, '') AS whatsapp, quantidade_de_vezes, instalment AS valor_parcela,
       nullif(vendedor, '') AS vendedor, nullif(comentarios, '') AS comentarios
FROM contracts

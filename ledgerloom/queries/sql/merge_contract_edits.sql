SELECT sheet_id, row_pos, branch_id, day_key(paid) AS id_data, tipo_produto, nome, whatsapp, vendedor,
       n AS num_parcelas, instalment AS valor_parcela, edit_id
FROM surviving_contracts

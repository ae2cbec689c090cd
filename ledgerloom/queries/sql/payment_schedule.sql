SELECT id_venda, instalment AS valor, day_key(due) AS id_data FROM dues

SELECT day_key(sold) AS id_data, nome, amount AS valor_receita_estimativa FROM entries

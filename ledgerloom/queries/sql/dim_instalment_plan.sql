SELECT row_number() OVER (ORDER BY num_parcelas NULLS FIRST, valor_parcela NULLS FIRST,
                                   data_primeira_parcela NULLS FIRST) AS id_parcelamento, *
FROM (SELECT DISTINCT num_parcelas, valor_parcela, valor_total, data_primeira_parcela, data_ultima_parcela
      FROM fact_contracts)

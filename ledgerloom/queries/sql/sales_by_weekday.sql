SELECT origem, year(sold)::INTEGER AS ano,
       ['segunda-feira', 'terça-feira', 'quarta-feira', 'quinta-feira', 'sexta-feira', 'sábado',
        'domingo'][isodow(sold)] AS dia_da_semana,
       count(DISTINCT sold) AS selling_days, count(*) AS total_vendas,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS receita_total, receita_total::DOUBLE / selling_days AS daily_revenue
FROM purchases
GROUP BY origem, ano, dia_da_semana

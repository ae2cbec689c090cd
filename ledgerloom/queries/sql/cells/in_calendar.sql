(:cell BETWEEN DATE '2018-01-01' AND DATE '2030-12-31')

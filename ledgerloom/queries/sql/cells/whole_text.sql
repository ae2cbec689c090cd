try_cast(regexp_extract(:cell, '^ *(\d{1,9}) *$', 1) AS BIGINT)

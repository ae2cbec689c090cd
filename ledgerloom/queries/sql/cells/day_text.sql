CASE WHEN regexp_matches(:cell, '^ *0000|0000 *$') THEN NULL
     WHEN regexp_full_match(:cell, ' *\d{1,2}/\d{1,2}/\d{4} *') THEN try_strptime(trim(:cell), '%d/%m/%Y')::DATE
     WHEN regexp_full_match(:cell, ' *\d{4}-\d\d-\d\d *') THEN try_cast(trim(:cell) AS DATE) END

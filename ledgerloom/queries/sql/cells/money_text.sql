try_cast(replace(regexp_extract(regexp_replace(replace(:cell, 'R$', ''), '[. \t\r\n\xA0]', '', 'g'),
                                '^[+-]?[0-9]+(,[0-9]+)?$'), ',', '.') AS DECIMAL(18, 2))

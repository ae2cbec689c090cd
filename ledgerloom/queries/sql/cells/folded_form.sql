trim(regexp_replace(lower(strip_accents(:cell)), ' +', ' ', 'g'), ' ')

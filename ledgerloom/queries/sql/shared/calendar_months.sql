SELECT id_data, data FROM dim_calendar WHERE day(data) = 1

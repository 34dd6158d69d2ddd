SELECT icao24, time_position, count(*) AS row_count FROM clean_states GROUP BY ALL HAVING count(*) > 1

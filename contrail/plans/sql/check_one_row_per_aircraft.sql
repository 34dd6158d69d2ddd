SELECT icao24, count(*) AS row_count FROM current_flights GROUP BY ALL HAVING count(*) > 1

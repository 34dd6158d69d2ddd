SELECT icao24, max(time_position) AS time_position, max(ingest_ts) AS ingest_ts FROM clean_states GROUP BY icao24

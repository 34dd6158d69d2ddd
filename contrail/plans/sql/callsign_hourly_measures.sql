SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(floor(epoch_us(time_position) / 3600000000) AS BIGINT) * 3600000000)) AS hour, callsign, count(DISTINCT icao24) AS active_flights,
       avg(baro_altitude) AS avg_altitude, count(*) AS report_count
FROM clean_states GROUP BY ALL

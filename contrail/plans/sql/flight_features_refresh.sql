SELECT icao24, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(floor(epoch_us(time_position) / 300000000) AS BIGINT) * 300000000)) AS feature_ts,
       avg(velocity) AS avg_velocity, max(velocity) AS max_velocity, avg(baro_altitude) AS avg_altitude,
       max(baro_altitude) AS max_altitude, avg(vertical_rate) AS avg_vertical_rate, count(*) AS position_count
FROM clean_states GROUP BY ALL

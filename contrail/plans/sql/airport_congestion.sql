SELECT struct_pack("start" := (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(floor(epoch_us(time_position) / 60000000) AS BIGINT) * 60000000)), "end" := (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(floor(epoch_us(time_position) / 60000000) AS BIGINT) * 60000000)) + to_microseconds(60000000)) AS "window", airport,
       count(*) AS flight_count, avg(baro_altitude) AS avg_altitude, max(velocity) AS max_velocity
FROM (SELECT *, CASE
    WHEN latitude BETWEEN 40.6 AND 40.8 AND longitude BETWEEN -74.2 AND -73.9 THEN 'JFK'
    WHEN latitude BETWEEN 51.1 AND 51.2 AND longitude BETWEEN -0.6 AND 0.3 THEN 'LHR'
    WHEN latitude BETWEEN 49.0 AND 49.1 AND longitude BETWEEN 2.4 AND 2.7 THEN 'CDG'
    WHEN latitude BETWEEN 40.3 AND 40.5 AND longitude BETWEEN -3.7 AND -3.4 THEN 'MAD' END AS airport FROM clean_states) WHERE airport IS NOT NULL
GROUP BY ALL

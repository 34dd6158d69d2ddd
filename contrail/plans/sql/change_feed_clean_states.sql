WITH deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source, ingest_ts, source_time, batch_id, row_number() OVER (PARTITION BY icao24, time_position ORDER BY source_time ASC NULLS FIRST, last_contact ASC NULLS FIRST, callsign ASC NULLS FIRST, origin_country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, baro_altitude ASC NULLS FIRST, on_ground ASC NULLS FIRST, velocity ASC NULLS FIRST, true_track ASC NULLS FIRST, vertical_rate ASC NULLS FIRST, geo_altitude ASC NULLS FIRST, squawk ASC NULLS FIRST, spi ASC NULLS FIRST, position_source ASC NULLS FIRST, ingest_ts ASC NULLS FIRST, batch_id ASC NULLS FIRST, sensors ASC NULLS FIRST) AS rn
    FROM raw_states WHERE coalesce(icao24 IS NOT NULL AND time_position > 0 AND origin_country IS NOT NULL, false)) WHERE rn = 1),
silver AS (
  SELECT * FROM (SELECT icao24, callsign, origin_country, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(TRY_CAST(trunc((time_position) * 1000000) AS BIGINT))) AS time_position, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(TRY_CAST(trunc((last_contact) * 1000000) AS BIGINT))) AS last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk, spi, position_source, ingest_ts FROM deduped) WHERE coalesce(longitude BETWEEN -180 AND 180, false) AND coalesce(latitude BETWEEN -90 AND 90, false) AND coalesce(baro_altitude >= -1000 OR baro_altitude IS NULL, false) AND coalesce(velocity >= 0 OR velocity IS NULL, false)),
after_rows AS (
  SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk, spi, position_source, ingest_ts FROM clean_states t
  WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.icao24 = t.icao24 AND s.time_position = t.time_position)
  UNION ALL SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk, spi, position_source, ingest_ts FROM silver),
before_rows AS (SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk, spi, position_source, ingest_ts FROM clean_states)
SELECT 'insert' AS change_type, * FROM (SELECT * FROM after_rows EXCEPT ALL SELECT * FROM before_rows)
UNION ALL
SELECT 'delete' AS change_type, * FROM (SELECT * FROM before_rows EXCEPT ALL SELECT * FROM after_rows)

WITH deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source, ingest_ts, source_time, batch_id, row_number() OVER (PARTITION BY icao24, time_position ORDER BY source_time ASC NULLS FIRST, last_contact ASC NULLS FIRST, callsign ASC NULLS FIRST, origin_country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, baro_altitude ASC NULLS FIRST, on_ground ASC NULLS FIRST, velocity ASC NULLS FIRST, true_track ASC NULLS FIRST, vertical_rate ASC NULLS FIRST, geo_altitude ASC NULLS FIRST, squawk ASC NULLS FIRST, spi ASC NULLS FIRST, position_source ASC NULLS FIRST, ingest_ts ASC NULLS FIRST, batch_id ASC NULLS FIRST, sensors ASC NULLS FIRST) AS rn
    FROM raw_states WHERE coalesce(icao24 IS NOT NULL AND time_position > 0 AND origin_country IS NOT NULL, false)) WHERE rn = 1)
SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source, ingest_ts, source_time, batch_id FROM deduped

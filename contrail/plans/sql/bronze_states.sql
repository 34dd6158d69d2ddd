SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source, ingest_ts, source_time, batch_id, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(TRY_CAST(trunc((time_position) * 1000000) AS BIGINT))) AS time_position_ts FROM raw_states WHERE coalesce(icao24 IS NOT NULL AND time_position > 0 AND origin_country IS NOT NULL, false)

SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source, ingest_ts, source_time, batch_id, list_filter([
    CASE WHEN NOT coalesce(icao24 IS NOT NULL, false) THEN 'icao24_not_null' END,
    CASE WHEN NOT coalesce(time_position > 0, false) THEN 'time_position_positive' END,
    CASE WHEN NOT coalesce(origin_country IS NOT NULL, false) THEN 'origin_country_not_null' END], lambda x: x IS NOT NULL) AS failed_rules
FROM raw_states WHERE NOT coalesce(icao24 IS NOT NULL AND time_position > 0 AND origin_country IS NOT NULL, false)

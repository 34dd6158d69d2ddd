SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk, spi, position_source, ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC NULLS LAST, ingest_ts DESC NULLS LAST, callsign ASC NULLS FIRST, origin_country ASC NULLS FIRST, last_contact ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, baro_altitude ASC NULLS FIRST, on_ground ASC NULLS FIRST, velocity ASC NULLS FIRST, true_track ASC NULLS FIRST, vertical_rate ASC NULLS FIRST, geo_altitude ASC NULLS FIRST, squawk ASC NULLS FIRST, spi ASC NULLS FIRST, position_source ASC NULLS FIRST) AS rn FROM clean_states) WHERE rn = 1

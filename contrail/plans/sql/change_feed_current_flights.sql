SELECT change_type, r.* FROM (WITH src AS (SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk, spi, position_source, ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC NULLS LAST, ingest_ts DESC NULLS LAST, callsign ASC NULLS FIRST, origin_country ASC NULLS FIRST, last_contact ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, baro_altitude ASC NULLS FIRST, on_ground ASC NULLS FIRST, velocity ASC NULLS FIRST, true_track ASC NULLS FIRST, vertical_rate ASC NULLS FIRST, geo_altitude ASC NULLS FIRST, squawk ASC NULLS FIRST, spi ASC NULLS FIRST, position_source ASC NULLS FIRST) AS rn FROM clean_states) WHERE rn = 1),
after_rows AS (
  SELECT CASE WHEN t.icao24 IS NULL OR s.time_position > t.time_position THEN s ELSE t END AS r
  FROM (SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk, spi, position_source, ingest_ts FROM current_flights) t FULL OUTER JOIN src s ON t.icao24 = s.icao24),
a AS (SELECT r.* FROM after_rows), b AS (SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk, spi, position_source, ingest_ts FROM current_flights)
SELECT CASE WHEN b.icao24 IS NULL THEN 'insert' WHEN a.icao24 IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN a.icao24 IS NULL THEN b ELSE a END AS r
FROM b FULL OUTER JOIN a ON b.icao24 = a.icao24
WHERE b.icao24 IS NULL OR a.icao24 IS NULL OR b.callsign IS DISTINCT FROM a.callsign OR b.origin_country IS DISTINCT FROM a.origin_country OR b.time_position IS DISTINCT FROM a.time_position OR b.last_contact IS DISTINCT FROM a.last_contact OR b.longitude IS DISTINCT FROM a.longitude OR b.latitude IS DISTINCT FROM a.latitude OR b.baro_altitude IS DISTINCT FROM a.baro_altitude OR b.on_ground IS DISTINCT FROM a.on_ground OR b.velocity IS DISTINCT FROM a.velocity OR b.true_track IS DISTINCT FROM a.true_track OR b.vertical_rate IS DISTINCT FROM a.vertical_rate OR b.geo_altitude IS DISTINCT FROM a.geo_altitude OR b.squawk IS DISTINCT FROM a.squawk OR b.spi IS DISTINCT FROM a.spi OR b.position_source IS DISTINCT FROM a.position_source OR b.ingest_ts IS DISTINCT FROM a.ingest_ts)

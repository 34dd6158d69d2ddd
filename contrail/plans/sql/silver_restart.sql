WITH validated AS (
  SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source, ingest_ts, source_time, batch_id, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(TRY_CAST(trunc((time_position) * 1000000) AS BIGINT))) AS time_position_ts FROM raw_states WHERE coalesce(icao24 IS NOT NULL AND time_position > 0 AND origin_country IS NOT NULL, false)),
wm AS (
  SELECT batch_id,
         max(newest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark,
         max(newest) OVER () - INTERVAL 10 MINUTE AS final_watermark
  FROM (SELECT batch_id, max(time_position_ts) AS newest FROM validated GROUP BY batch_id)),
on_time AS (
  SELECT v.* FROM validated v LEFT JOIN wm USING (batch_id)
  WHERE NOT coalesce(v.time_position_ts < wm.watermark, false)),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24, time_position ORDER BY batch_id, source_time ASC NULLS FIRST, last_contact ASC NULLS FIRST, callsign ASC NULLS FIRST, origin_country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, baro_altitude ASC NULLS FIRST, on_ground ASC NULLS FIRST, velocity ASC NULLS FIRST, true_track ASC NULLS FIRST, vertical_rate ASC NULLS FIRST, geo_altitude ASC NULLS FIRST, squawk ASC NULLS FIRST, spi ASC NULLS FIRST, position_source ASC NULLS FIRST, ingest_ts ASC NULLS FIRST, batch_id ASC NULLS FIRST, sensors ASC NULLS FIRST) AS rn FROM on_time)
  WHERE rn = 1)
SELECT * FROM (SELECT icao24, callsign, origin_country, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(TRY_CAST(trunc((time_position) * 1000000) AS BIGINT))) AS time_position, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(TRY_CAST(trunc((last_contact) * 1000000) AS BIGINT))) AS last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk, spi, position_source, ingest_ts FROM kept) WHERE coalesce(longitude BETWEEN -180 AND 180, false) AND coalesce(latitude BETWEEN -90 AND 90, false) AND coalesce(baro_altitude >= -1000 OR baro_altitude IS NULL, false) AND coalesce(velocity >= 0 OR velocity IS NULL, false)

WITH validated AS (
  SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source, ingest_ts, source_time, batch_id, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(TRY_CAST(trunc((time_position) * 1000000) AS BIGINT))) AS time_position_ts FROM raw_states WHERE coalesce(icao24 IS NOT NULL AND time_position > 0 AND origin_country IS NOT NULL, false)),
wm AS (
  SELECT batch_id,
         max(newest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark,
         max(newest) OVER () - INTERVAL 10 MINUTE AS final_watermark
  FROM (SELECT batch_id, max(time_position_ts) AS newest FROM validated GROUP BY batch_id))
SELECT icao24, time_position, source_time, batch_id, watermark FROM validated JOIN wm USING (batch_id)
WHERE time_position_ts < watermark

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
  WHERE rn = 1),
batches AS (SELECT DISTINCT batch_id FROM raw_states),
typed AS (SELECT batch_id, longitude, latitude, baro_altitude, velocity FROM kept)
SELECT batch_id, 'bronze.dlt_bronze_states' AS dataset, 'icao24_not_null' AS name, CAST(count_if(coalesce(icao24 IS NOT NULL, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(icao24 IS NOT NULL, false)) AS BIGINT) AS failed_records FROM raw_states GROUP BY batch_id
UNION ALL
SELECT batch_id, 'bronze.dlt_bronze_states' AS dataset, 'time_position_positive' AS name, CAST(count_if(coalesce(time_position > 0, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(time_position > 0, false)) AS BIGINT) AS failed_records FROM raw_states GROUP BY batch_id
UNION ALL
SELECT batch_id, 'bronze.dlt_bronze_states' AS dataset, 'origin_country_not_null' AS name, CAST(count_if(coalesce(origin_country IS NOT NULL, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(origin_country IS NOT NULL, false)) AS BIGINT) AS failed_records FROM raw_states GROUP BY batch_id
UNION ALL
SELECT b.batch_id, x.dataset, x.name, coalesce(y.passed_records, 0), coalesce(y.failed_records, 0)
FROM batches b CROSS JOIN (VALUES ('silver.clean_states', 'longitude_range'), ('silver.clean_states', 'latitude_range'), ('silver.clean_states', 'altitude_floor'), ('silver.clean_states', 'velocity_nonneg')) x(dataset, name)
LEFT JOIN (SELECT batch_id, 'silver.clean_states' AS dataset, 'longitude_range' AS name, CAST(count_if(coalesce(longitude BETWEEN -180 AND 180, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(longitude BETWEEN -180 AND 180, false)) AS BIGINT) AS failed_records FROM typed GROUP BY batch_id
UNION ALL
SELECT batch_id, 'silver.clean_states' AS dataset, 'latitude_range' AS name, CAST(count_if(coalesce(latitude BETWEEN -90 AND 90, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(latitude BETWEEN -90 AND 90, false)) AS BIGINT) AS failed_records FROM typed GROUP BY batch_id
UNION ALL
SELECT batch_id, 'silver.clean_states' AS dataset, 'altitude_floor' AS name, CAST(count_if(coalesce(baro_altitude >= -1000 OR baro_altitude IS NULL, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(baro_altitude >= -1000 OR baro_altitude IS NULL, false)) AS BIGINT) AS failed_records FROM typed GROUP BY batch_id
UNION ALL
SELECT batch_id, 'silver.clean_states' AS dataset, 'velocity_nonneg' AS name, CAST(count_if(coalesce(velocity >= 0 OR velocity IS NULL, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(velocity >= 0 OR velocity IS NULL, false)) AS BIGINT) AS failed_records FROM typed GROUP BY batch_id) y ON y.batch_id = b.batch_id AND y.name = x.name

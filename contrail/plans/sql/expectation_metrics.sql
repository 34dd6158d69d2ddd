WITH deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source, ingest_ts, source_time, batch_id, row_number() OVER (PARTITION BY icao24, time_position ORDER BY source_time ASC NULLS FIRST, last_contact ASC NULLS FIRST, callsign ASC NULLS FIRST, origin_country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, baro_altitude ASC NULLS FIRST, on_ground ASC NULLS FIRST, velocity ASC NULLS FIRST, true_track ASC NULLS FIRST, vertical_rate ASC NULLS FIRST, geo_altitude ASC NULLS FIRST, squawk ASC NULLS FIRST, spi ASC NULLS FIRST, position_source ASC NULLS FIRST, ingest_ts ASC NULLS FIRST, batch_id ASC NULLS FIRST, sensors ASC NULLS FIRST) AS rn
    FROM raw_states WHERE coalesce(icao24 IS NOT NULL AND time_position > 0 AND origin_country IS NOT NULL, false)) WHERE rn = 1)
SELECT 'bronze.dlt_bronze_states' AS dataset, 'icao24_not_null' AS name, CAST(count_if(coalesce(icao24 IS NOT NULL, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(icao24 IS NOT NULL, false)) AS BIGINT) AS failed_records FROM raw_states
UNION ALL
SELECT 'bronze.dlt_bronze_states' AS dataset, 'time_position_positive' AS name, CAST(count_if(coalesce(time_position > 0, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(time_position > 0, false)) AS BIGINT) AS failed_records FROM raw_states
UNION ALL
SELECT 'bronze.dlt_bronze_states' AS dataset, 'origin_country_not_null' AS name, CAST(count_if(coalesce(origin_country IS NOT NULL, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(origin_country IS NOT NULL, false)) AS BIGINT) AS failed_records FROM raw_states
UNION ALL
SELECT 'silver.clean_states' AS dataset, 'longitude_range' AS name, CAST(count_if(coalesce(longitude BETWEEN -180 AND 180, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(longitude BETWEEN -180 AND 180, false)) AS BIGINT) AS failed_records FROM deduped
UNION ALL
SELECT 'silver.clean_states' AS dataset, 'latitude_range' AS name, CAST(count_if(coalesce(latitude BETWEEN -90 AND 90, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(latitude BETWEEN -90 AND 90, false)) AS BIGINT) AS failed_records FROM deduped
UNION ALL
SELECT 'silver.clean_states' AS dataset, 'altitude_floor' AS name, CAST(count_if(coalesce(baro_altitude >= -1000 OR baro_altitude IS NULL, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(baro_altitude >= -1000 OR baro_altitude IS NULL, false)) AS BIGINT) AS failed_records FROM deduped
UNION ALL
SELECT 'silver.clean_states' AS dataset, 'velocity_nonneg' AS name, CAST(count_if(coalesce(velocity >= 0 OR velocity IS NULL, false)) AS BIGINT) AS passed_records, CAST(count_if(NOT coalesce(velocity >= 0 OR velocity IS NULL, false)) AS BIGINT) AS failed_records FROM deduped

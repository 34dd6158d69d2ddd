WITH s AS (
  SELECT file_name, unnest(range(CAST(json_array_length(json_extract(payload, '$.states')) AS BIGINT))) AS state_index,
         json_extract(payload, '$.states') AS states
  FROM snapshot_files WHERE (json_valid(payload) AND json_type(payload) = 'OBJECT') AND json_type(json_extract(payload, '$.states')) = 'ARRAY'),
e AS (SELECT file_name, state_index, json_extract(states, '$[' || state_index || ']') AS state FROM s),
flat AS (
SELECT file_name, json_extract_string(state, '$[0]') AS icao24, json_extract_string(state, '$[1]') AS callsign, json_extract_string(state, '$[2]') AS origin_country, TRY_CAST(json_extract_string(state, '$[3]') AS DOUBLE) AS time_position,
  TRY_CAST(json_extract_string(state, '$[4]') AS DOUBLE) AS last_contact, TRY_CAST(json_extract_string(state, '$[5]') AS DOUBLE) AS longitude, TRY_CAST(json_extract_string(state, '$[6]') AS DOUBLE) AS latitude, TRY_CAST(json_extract_string(state, '$[7]') AS DOUBLE) AS baro_altitude, TRY_CAST(json_extract_string(state, '$[8]') AS BOOLEAN) AS on_ground,
  TRY_CAST(json_extract_string(state, '$[9]') AS DOUBLE) AS velocity, TRY_CAST(json_extract_string(state, '$[10]') AS DOUBLE) AS true_track, TRY_CAST(json_extract_string(state, '$[11]') AS DOUBLE) AS vertical_rate,
  TRY_CAST(json_extract(state, '$[12]') AS DOUBLE[]) AS sensors, TRY_CAST(json_extract_string(state, '$[13]') AS DOUBLE) AS geo_altitude, json_extract_string(state, '$[14]') AS squawk, TRY_CAST(json_extract_string(state, '$[15]') AS BOOLEAN) AS spi,
  coalesce(TRY_CAST(json_extract_string(state, '$[16]') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(state, '$[16]') AS DOUBLE)) AS BIGINT)) AS position_source
FROM e),
raw AS (
  SELECT flat.*, coalesce(TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.time') AS DOUBLE)) AS BIGINT), 9000000000) AS source_time
  FROM flat JOIN snapshot_files USING (file_name)),
bronze AS (SELECT * FROM raw WHERE icao24 IS NOT NULL AND origin_country IS NOT NULL AND time_position > 0),
kept AS (
  SELECT * FROM bronze
  QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY source_time ASC NULLS FIRST, last_contact ASC NULLS FIRST, callsign ASC NULLS FIRST,
    origin_country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, baro_altitude ASC NULLS FIRST, on_ground ASC NULLS FIRST,
    velocity ASC NULLS FIRST, true_track ASC NULLS FIRST, vertical_rate ASC NULLS FIRST, geo_altitude ASC NULLS FIRST, squawk ASC NULLS FIRST,
    spi ASC NULLS FIRST, position_source ASC NULLS FIRST) = 1),
checked AS (
  SELECT *, coalesce(longitude BETWEEN -180 AND 180, false) AS a, coalesce(latitude BETWEEN -90 AND 90, false) AS b,
         coalesce(baro_altitude >= -1000, true) AS c, coalesce(velocity >= 0, true) AS d
  FROM kept),
silver AS (SELECT * FROM checked WHERE a AND b AND c AND d)
SELECT 'bronze.raw_states' AS table_name, count(*) AS row_count, NULL::BIGINT AS failed_records FROM raw
UNION ALL
SELECT 'bronze.dlt_bronze_states', (SELECT count(*) FROM bronze),
       (count_if(icao24 IS NULL) + count_if(origin_country IS NULL) + count_if(NOT coalesce(time_position > 0, false)))::BIGINT FROM raw
UNION ALL
SELECT 'silver.clean_states', (SELECT count(*) FROM silver), (count_if(NOT a) + count_if(NOT b) + count_if(NOT c) + count_if(NOT d))::BIGINT FROM checked
UNION ALL
SELECT 'gold.current_flights', count(DISTINCT icao24), NULL FROM silver
UNION ALL
SELECT 'ml_features.flight_features', count(*), NULL FROM (SELECT DISTINCT icao24, floor(time_position / 300) FROM silver)

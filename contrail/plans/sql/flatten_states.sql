WITH s AS (
  SELECT file_name, unnest(range(CAST(json_array_length(json_extract(payload, '$.states')) AS BIGINT))) AS state_index,
         json_extract(payload, '$.states') AS states
  FROM snapshot_files WHERE (json_valid(payload) AND json_type(payload) = 'OBJECT') AND json_type(json_extract(payload, '$.states')) = 'ARRAY'),
e AS (SELECT file_name, state_index, json_extract(states, '$[' || state_index || ']') AS state FROM s)
SELECT file_name, state_index, json_extract_string(state, '$[0]') AS icao24, json_extract_string(state, '$[1]') AS callsign, json_extract_string(state, '$[2]') AS origin_country, TRY_CAST(json_extract_string(state, '$[3]') AS DOUBLE) AS time_position,
  TRY_CAST(json_extract_string(state, '$[4]') AS DOUBLE) AS last_contact, TRY_CAST(json_extract_string(state, '$[5]') AS DOUBLE) AS longitude, TRY_CAST(json_extract_string(state, '$[6]') AS DOUBLE) AS latitude, TRY_CAST(json_extract_string(state, '$[7]') AS DOUBLE) AS baro_altitude, TRY_CAST(json_extract_string(state, '$[8]') AS BOOLEAN) AS on_ground,
  TRY_CAST(json_extract_string(state, '$[9]') AS DOUBLE) AS velocity, TRY_CAST(json_extract_string(state, '$[10]') AS DOUBLE) AS true_track, TRY_CAST(json_extract_string(state, '$[11]') AS DOUBLE) AS vertical_rate,
  TRY_CAST(json_extract(state, '$[12]') AS DOUBLE[]) AS sensors, TRY_CAST(json_extract_string(state, '$[13]') AS DOUBLE) AS geo_altitude, json_extract_string(state, '$[14]') AS squawk, TRY_CAST(json_extract_string(state, '$[15]') AS BOOLEAN) AS spi,
  coalesce(TRY_CAST(json_extract_string(state, '$[16]') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(state, '$[16]') AS DOUBLE)) AS BIGINT)) AS position_source
FROM e

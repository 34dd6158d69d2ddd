SELECT batch_id, count(*) AS row_count,
       count_if(NOT coalesce(icao24 IS NOT NULL, false)) AS icao24_failed,
       count_if(NOT coalesce(time_position > 0, false)) AS time_position_failed,
       count_if(NOT coalesce(origin_country IS NOT NULL, false)) AS origin_country_failed,
       count_if(coalesce(icao24 IS NOT NULL AND time_position > 0 AND origin_country IS NOT NULL, false)) AS passed_count
FROM raw_states GROUP BY batch_id

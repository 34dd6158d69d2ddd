WITH labels AS (
  SELECT icao24, time_position,
         bool_or(coalesce(baro_altitude > 15000, false) OR coalesce(velocity > 400, false) OR coalesce(vertical_rate > 25 OR vertical_rate < -25, false)) AS is_anomaly
  FROM clean_states GROUP BY ALL),
features AS (
  SELECT icao24, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(floor(epoch_us(time_position) / 300000000) AS BIGINT) * 300000000)) AS feature_ts,
         avg(velocity) AS avg_velocity, max(velocity) AS max_velocity, avg(baro_altitude) AS avg_altitude,
         max(baro_altitude) AS max_altitude, avg(vertical_rate) AS avg_vertical_rate, count(*) AS position_count
  FROM clean_states GROUP BY ALL),
ended AS (SELECT *, feature_ts + INTERVAL 5 MINUTE AS ended_ts FROM features)
SELECT l.icao24, l.time_position, l.is_anomaly, e.feature_ts, e.avg_velocity, e.max_velocity, e.avg_altitude, e.max_altitude, e.avg_vertical_rate, e.position_count
FROM labels l ASOF LEFT JOIN ended e ON l.icao24 = e.icao24 AND l.time_position >= e.ended_ts

WITH wm AS (
  SELECT ingest_ts, max(newest) OVER (ORDER BY ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
  FROM (SELECT ingest_ts, max(time_position) AS newest FROM clean_states GROUP BY ingest_ts)),
rows AS (SELECT c.*, (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(floor(epoch_us(c.time_position) / 300000000) AS BIGINT) * 300000000)) AS feature_ts, wm.watermark FROM clean_states c JOIN wm USING (ingest_ts))
SELECT icao24, feature_ts, avg(velocity) AS avg_velocity, max(velocity) AS max_velocity, avg(baro_altitude) AS avg_altitude,
       max(baro_altitude) AS max_altitude, avg(vertical_rate) AS avg_vertical_rate, count(*) AS position_count
FROM rows WHERE watermark IS NULL OR feature_ts + INTERVAL 5 MINUTE >= watermark
GROUP BY icao24, feature_ts

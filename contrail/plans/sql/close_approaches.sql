WITH p AS (
  SELECT DISTINCT icao24, time_position AS t, latitude AS lat, longitude AS lon, baro_altitude AS h
  FROM clean_states
  WHERE NOT on_ground AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND isfinite(baro_altitude)),
pairs AS (
  SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, least(a.t, b.t) AS t,
         2 * 6371.0 * asin(least(1.0, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS km
  FROM p a JOIN p b ON b.t >= a.t - INTERVAL 10 SECOND AND b.t <= a.t + INTERVAL 10 SECOND
  WHERE a.icao24 < b.icao24 AND abs(a.h - b.h) < 300)
SELECT icao24_a, icao24_b, date_trunc('minute', t) AS minute, min(km) AS min_distance_km
FROM pairs WHERE km < 9.26 GROUP BY ALL

WITH zones AS (
  SELECT zone_code, CASE WHEN len(vertices) > 1 AND vertices[1] = vertices[len(vertices)] THEN vertices[1:len(vertices) - 1] ELSE vertices END AS ring
  FROM airport_zones
  WHERE vertices IS NOT NULL AND len(list_filter(vertices, lambda p: p IS NULL OR p.lat IS NULL OR p.lon IS NULL)) = 0
    AND len(list_distinct(vertices)) >= 3),
edges AS (
  SELECT zone_code, ring[i] AS a, ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END] AS b
  FROM zones, range(1, len(zones.ring) + 1) r(i)),
pts AS (SELECT row_number() OVER () AS rid, * FROM clean_states),
hits AS (
  SELECT p.rid, e.zone_code
  FROM pts p JOIN edges e
    ON ((e.a.lat > p.latitude) <> (e.b.lat > p.latitude))
   AND p.longitude < (e.b.lon - e.a.lon) * (p.latitude - e.a.lat) / (e.b.lat - e.a.lat) + e.a.lon
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND NOT isnan(p.latitude) AND NOT isnan(p.longitude)
  GROUP BY p.rid, e.zone_code HAVING count(*) % 2 = 1),
inside AS (SELECT p.*, h.zone_code FROM pts p JOIN hits h USING (rid))
SELECT icao24, time_position, ingest_ts, latitude, longitude, zone_code FROM inside

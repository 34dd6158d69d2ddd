SELECT r.origin_country, r.row_count, (c.country_name IS NOT NULL) AS is_valid
FROM (SELECT origin_country, count(*) AS row_count FROM raw_states GROUP BY origin_country) r
LEFT JOIN (SELECT DISTINCT country_name FROM countries) c ON r.origin_country = c.country_name

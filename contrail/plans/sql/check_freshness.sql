WITH src AS (SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(max(source_time) * 1000000) AS as_of FROM raw_states),
t AS (SELECT 'clean_states' AS table_name, max(time_position) AS newest_ts FROM clean_states
      UNION ALL SELECT 'current_flights', max(time_position) FROM current_flights)
SELECT table_name, newest_ts, as_of, (epoch_us(as_of) - epoch_us(newest_ts)) / 1e6 AS lag_seconds,
       coalesce((epoch_us(as_of) - epoch_us(newest_ts)) / 1e6 <= 900, false) AS is_fresh
FROM t, src

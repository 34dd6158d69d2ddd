SELECT pipeline_id, e.dataset AS dataset, e.name AS name, CAST(sum(e.passed_records) AS BIGINT) AS passed_records,
       CAST(sum(e.failed_records) AS BIGINT) AS failed_records, count(*) AS event_count
FROM (SELECT origin.pipeline_id AS pipeline_id, unnest(expectations) AS e FROM event_log
      WHERE event_type = 'flow_progress' AND expectations IS NOT NULL)
GROUP BY ALL

SELECT file_name, landed_ts, CAST(length(payload) AS BIGINT) AS payload_length FROM snapshot_files WHERE NOT (json_valid(payload) AND json_type(payload) = 'OBJECT')

-- uses: flows
SELECT flow_id, raw_timestamp AS timestamp, raw_duration AS flow_duration, raw_rate AS flow_bytes_per_s, source_file,
  CASE WHEN timestamp IS NULL THEN 'bad timestamp'
       WHEN flow_duration IS NULL THEN 'bad duration'
       WHEN flow_bytes_per_s IS NULL OR isnan(flow_bytes_per_s) THEN 'missing rate'
       ELSE 'backward' END AS reason
FROM flows
WHERE timestamp IS NULL
   OR (timestamp >= TIMESTAMP '2024-03-05 00:00:00' AND timestamp < TIMESTAMP '2024-03-06 00:00:00'
       AND (flow_duration IS NULL OR flow_bytes_per_s IS NULL OR isnan(flow_bytes_per_s)
            OR date_trunc('second', timestamp + to_microseconds(flow_duration * 1000)) < date_trunc('second', timestamp)))

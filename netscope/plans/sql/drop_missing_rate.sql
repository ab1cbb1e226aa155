-- uses: flows
SELECT flow_id, timestamp, flow_duration, flow_bytes_per_s FROM flows
WHERE flow_bytes_per_s IS NOT NULL AND NOT isnan(flow_bytes_per_s)

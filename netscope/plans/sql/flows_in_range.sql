-- uses: flows
SELECT flow_id, timestamp, flow_duration, flow_bytes_per_s FROM flows
WHERE timestamp >= TIMESTAMP '2024-03-05 00:00:00' AND timestamp < TIMESTAMP '2024-03-06 00:00:00'

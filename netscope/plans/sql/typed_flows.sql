-- uses: flows
SELECT flow_id, timestamp, flow_duration, flow_bytes_per_s FROM flows

-- uses: flows
SELECT flow_id, timestamp, end_timestamp, delta, flow_bytes_per_s FROM usable

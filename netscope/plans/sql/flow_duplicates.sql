SELECT flow_id, timestamp, source_file, COUNT(*) AS copies
FROM flow_records WHERE flow_id IS DISTINCT FROM ' Flow ID'
GROUP BY flow_id, src_ip, src_port, dst_ip, dst_port, protocol, timestamp, flow_duration, total_fwd_packets, total_backward_packets, total_length_fwd_packets, total_length_bwd_packets, flow_bytes_per_s, flow_packets_per_s, label, source_file HAVING COUNT(*) >= 2

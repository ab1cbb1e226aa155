WITH h AS (
  SELECT DISTINCT [flow_id, src_ip, src_port, dst_ip, dst_port, protocol, timestamp, flow_duration, total_fwd_packets,
                   total_backward_packets, total_length_fwd_packets, total_length_bwd_packets, flow_bytes_per_s,
                   flow_packets_per_s, label] AS titles
  FROM flow_records WHERE flow_id = ' Flow ID'),
e AS (SELECT CAST(generate_subscripts(titles, 1) AS INT) AS position, unnest(titles) AS raw_name FROM h)
SELECT position, raw_name,
  lower(replace(replace(regexp_replace(raw_name, '^\s+|\s+$', '', 'g'), ' ', '_'), '/s', '_per_s')) AS name
FROM e

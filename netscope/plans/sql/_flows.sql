-- Typed flow records (every row, header rows included).
flow_text AS (
  SELECT *,
    regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t_ts,
    regexp_replace(flow_duration, '^\s+|\s+$', '', 'g') AS t_dur,
    regexp_replace(flow_bytes_per_s, '^\s+|\s+$', '', 'g') AS t_rate
  FROM flow_records),
flows AS (
  SELECT flow_id, timestamp AS raw_timestamp, flow_duration AS raw_duration, flow_bytes_per_s AS raw_rate, source_file,
    src_ip, dst_ip, label,
    CASE WHEN regexp_matches(regexp_replace(dst_port, '^\s+|\s+$', '', 'g'), '^[+-]?\d+$') THEN TRY_CAST(regexp_replace(dst_port, '^\s+|\s+$', '', 'g') AS BIGINT) END AS dst_port,
    CASE WHEN regexp_matches(regexp_replace(total_length_fwd_packets, '^\s+|\s+$', '', 'g'), '^[+-]?\d+$') THEN TRY_CAST(regexp_replace(total_length_fwd_packets, '^\s+|\s+$', '', 'g') AS BIGINT) END AS fwd,
    CASE WHEN regexp_matches(regexp_replace(total_length_bwd_packets, '^\s+|\s+$', '', 'g'), '^[+-]?\d+$') THEN TRY_CAST(regexp_replace(total_length_bwd_packets, '^\s+|\s+$', '', 'g') AS BIGINT) END AS bwd,
    CASE WHEN regexp_matches(t_ts, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$') THEN try_strptime(t_ts, '%d/%m/%Y %H:%M:%S')
         WHEN regexp_matches(t_ts, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') THEN try_strptime(t_ts, '%d/%m/%Y %H:%M')
    END AS timestamp,
    CASE WHEN regexp_matches(t_dur, '^[+-]?\d+$') THEN TRY_CAST(t_dur AS BIGINT) END AS flow_duration,
    CASE WHEN regexp_matches(t_rate, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(t_rate AS DOUBLE)
         WHEN t_rate IN ('Infinity', '+Infinity') THEN CAST('Infinity' AS DOUBLE)
         WHEN t_rate = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
         WHEN t_rate = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS flow_bytes_per_s
  FROM flow_text),
usable AS (
  SELECT *, timestamp + to_microseconds(flow_duration * 1000) AS end_timestamp, flow_duration / 1000.0 AS delta
  FROM flows
  WHERE timestamp >= TIMESTAMP '2024-03-05 00:00:00' AND timestamp < TIMESTAMP '2024-03-06 00:00:00'
    AND flow_bytes_per_s IS NOT NULL AND NOT isnan(flow_bytes_per_s) AND flow_duration IS NOT NULL),
spans AS (
  SELECT *, date_trunc('second', timestamp) AS s0, date_trunc('second', end_timestamp) AS s1,
    epoch(date_trunc('second', end_timestamp)) - epoch(date_trunc('second', timestamp)) + 1 AS n
  FROM usable)

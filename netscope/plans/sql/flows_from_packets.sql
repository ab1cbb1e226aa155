-- uses: packets
WITH p AS (
  SELECT sensor, line_id, ts, source, destination, COALESCE(length, 0) AS length,
    least(source, destination) AS a, greatest(source, destination) AS b
  FROM typed WHERE ts IS NOT NULL AND len(string_split(source, '.')) = 5 AND len(string_split(destination, '.')) = 5),
marked AS (
  SELECT *, COALESCE(epoch_us(ts) - epoch_us(LAG(ts) OVER w) > 120000000, TRUE) AS starts
  FROM p WINDOW w AS (PARTITION BY sensor, a, b ORDER BY ts, line_id)),
numbered AS (
  SELECT *, SUM(starts::INT) OVER (PARTITION BY sensor, a, b ORDER BY ts, line_id) AS flow FROM marked),
directed AS (
  SELECT *, FIRST_VALUE(source) OVER w AS src, FIRST_VALUE(destination) OVER w AS dst
  FROM numbered WINDOW w AS (PARTITION BY sensor, a, b, flow ORDER BY ts, line_id)),
summed AS (
  SELECT sensor, src, dst, MIN(ts) AS started, (epoch_us(MAX(ts)) - epoch_us(MIN(ts))) // 1000 AS duration, SUM(length) AS bytes,
    COUNT(*) FILTER (WHERE source = src) AS fwd, COUNT(*) FILTER (WHERE source <> src) AS bwd,
    COALESCE(SUM(length) FILTER (WHERE source = src), 0) AS fwd_bytes, COALESCE(SUM(length) FILTER (WHERE source <> src), 0) AS bwd_bytes
  FROM directed GROUP BY sensor, a, b, flow, src, dst)
SELECT sensor, src AS source, dst AS destination, started AS timestamp, duration AS flow_duration, fwd AS total_fwd_packets,
  bwd AS total_backward_packets, fwd_bytes::BIGINT AS total_length_fwd_packets, bwd_bytes::BIGINT AS total_length_bwd_packets,
  CASE WHEN duration > 0 THEN bytes * 1000.0 / duration END AS flow_bytes_per_s
FROM summed

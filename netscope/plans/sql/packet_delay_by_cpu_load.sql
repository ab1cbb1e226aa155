-- uses: packets, cpu
WITH events AS (
  SELECT t.sensor, t.ts AS at, (epoch_us(f.received_at) - epoch_us(t.ts)) / 1e6 AS lag, NULL AS dropped
  FROM typed t JOIN feed f USING (line_id) WHERE t.ts IS NOT NULL
  UNION ALL
  SELECT sensor, received_at, NULL, CAST(regexp_extract(value, '(\d+) packets', 1) AS BIGINT)
  FROM feed WHERE regexp_matches(value, '^\s*\d+ packets dropped by kernel\s*$')),
loads AS (
  SELECT instance AS sensor, collected_at AS at, arg_max(100 - idle, snapshot_id) AS load
  FROM cpu_ok WHERE idle IS NOT NULL AND NOT isnan(idle) GROUP BY 1, 2)
SELECT e.sensor, CASE WHEN l.load IS NOT NULL THEN CAST(floor(least(greatest(l.load, 0), 90) / 10) * 10 AS INT) END AS band, COUNT(e.lag) AS packets,
  COUNT(*) FILTER (WHERE e.lag > 300) AS late, quantile_disc(e.lag, 0.5) AS median_lag,
  CAST(COALESCE(SUM(e.dropped), 0) AS BIGINT) AS dropped
FROM events e ASOF LEFT JOIN loads l ON e.sensor = l.sensor AND e.at >= l.at
GROUP BY 1, 2

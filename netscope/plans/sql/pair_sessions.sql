-- uses: packets
WITH p AS (SELECT * FROM typed WHERE ts IS NOT NULL AND source IS NOT NULL AND destination IS NOT NULL),
g AS (SELECT *, LAG(ts) OVER (PARTITION BY source, destination ORDER BY ts, line_id) AS prev FROM p),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 30000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY source, destination ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT source, destination, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS packets,
  CAST(COALESCE(SUM(length), 0) AS BIGINT) AS bytes
FROM s GROUP BY source, destination, sid

-- uses: beats
WITH d AS (SELECT DISTINCT instance, ts FROM beats WHERE ts IS NOT NULL),
n AS (SELECT instance, ts, LEAD(ts) OVER (PARTITION BY instance ORDER BY ts) AS nxt FROM d)
SELECT instance, ts AS gap_start, nxt AS gap_end, (epoch_us(nxt) - epoch_us(ts)) / 1e6 AS gap_seconds
FROM n WHERE nxt IS NOT NULL AND (epoch_us(nxt) - epoch_us(ts)) / 1e6 > 60

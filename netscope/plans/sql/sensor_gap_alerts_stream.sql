-- uses: beats
WITH d AS (SELECT DISTINCT instance, ts FROM beats WHERE ts IS NOT NULL),
n AS (SELECT instance, ts, LEAD(ts) OVER (PARTITION BY instance ORDER BY ts) AS nxt, MAX(ts) OVER () AS latest FROM d)
SELECT instance, ts AS gap_start, nxt AS gap_end FROM n WHERE epoch_us(COALESCE(nxt, latest)) - epoch_us(ts) > 60000000

-- uses: flows
SELECT timestamp, (epoch_us(LEAD(timestamp) OVER (ORDER BY timestamp)) - epoch_us(timestamp)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT timestamp FROM flows WHERE timestamp IS NOT NULL)

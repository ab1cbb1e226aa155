-- uses: packets
SELECT t.line_id, t.sensor, t.ts, f.received_at, (epoch_us(f.received_at) - epoch_us(t.ts)) / 1e6 AS lag_seconds
FROM typed t JOIN feed f USING (line_id)
WHERE t.ts IS NOT NULL AND (epoch_us(f.received_at) - epoch_us(t.ts)) / 1e6 > 300

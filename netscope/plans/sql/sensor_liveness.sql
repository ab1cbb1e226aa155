-- uses: beats
WITH l AS (
  SELECT instance, MAX(ts) AS last_beat, COUNT(DISTINCT ts) AS beats FROM beats
  WHERE ts IS NOT NULL AND ts <= TIMESTAMP '2024-03-11 00:00:00' GROUP BY instance)
SELECT s.sensor, l.last_beat, COALESCE(l.beats, 0) AS beats,
  l.last_beat IS NULL OR epoch_us(TIMESTAMP '2024-03-11 00:00:00') - epoch_us(l.last_beat) > 60000000 AS silent
FROM sensors s LEFT JOIN l ON s.sensor = l.instance

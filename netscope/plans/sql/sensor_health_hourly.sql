-- uses: packets, beats, cpu
WITH grid AS (SELECT s.sensor, unnest(generate_series(TIMESTAMP '2024-03-04 00:00:00', TIMESTAMP '2024-03-10 23:00:00', INTERVAL 1 HOUR)) AS hour FROM sensors s),
b AS (SELECT instance AS sensor, date_trunc('hour', ts) AS hour, COUNT(DISTINCT ts) AS beats FROM beats WHERE ts IS NOT NULL GROUP BY 1, 2),
c AS (SELECT instance AS sensor, date_trunc('hour', collected_at) AS hour, COUNT(*) AS samples, AVG(100 - idle) AS avg_busy
      FROM cpu_ok WHERE idle IS NOT NULL AND NOT isnan(idle) GROUP BY 1, 2),
p AS (SELECT sensor, date_trunc('hour', ts) AS hour, COUNT(*) AS packets FROM typed WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT g.sensor, g.hour, COALESCE(b.beats, 0) AS beats, COALESCE(c.samples, 0) AS samples, c.avg_busy,
  COALESCE(p.packets, 0) AS packets
FROM grid g LEFT JOIN b USING (sensor, hour) LEFT JOIN c USING (sensor, hour) LEFT JOIN p USING (sensor, hour)

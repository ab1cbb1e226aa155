-- uses: cpu
SELECT instance, date_trunc('minute', collected_at) AS minute, COUNT(*) AS samples,
  AVG(100 - idle) AS avg_busy, MAX(100 - idle) AS max_busy
FROM cpu_ok WHERE idle IS NOT NULL AND NOT isnan(idle) GROUP BY 1, 2

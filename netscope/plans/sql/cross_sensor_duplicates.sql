-- uses: packets
SELECT f.capture_date, f.value, COUNT(DISTINCT f.sensor) AS sensors, COUNT(*) AS copies,
  arg_min(f.sensor, (f.received_at, f.line_id)) AS first_sensor
FROM feed f JOIN parsed p USING (line_id)
WHERE f.value IS NOT NULL AND p.time IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT f.sensor) >= 2

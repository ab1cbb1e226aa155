-- uses: packets
SELECT sensor, capture_date,
  concat_ws(',', CASE WHEN time IS NULL THEN 'time' END, CASE WHEN source IS NULL THEN 'source' END,
            CASE WHEN destination IS NULL THEN 'destination' END, CASE WHEN flags IS NULL THEN 'flags' END,
            CASE WHEN length IS NULL THEN 'length' END) AS failed,
  COUNT(*) AS lines
FROM parsed GROUP BY 1, 2, 3

-- uses: packets
SELECT line_id, sensor, capture_date, value FROM parsed
WHERE time IS NULL AND source IS NULL AND destination IS NULL AND flags IS NULL AND length IS NULL

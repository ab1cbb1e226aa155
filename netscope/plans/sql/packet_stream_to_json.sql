-- uses: rows
SELECT line_id, sensor, capture_date, time, source, destination, flags, length,
  list_filter([CASE WHEN time IS NULL THEN MAP {'time': 'no match'} END,
               CASE WHEN source IS NULL THEN MAP {'source': 'no match'} END,
               CASE WHEN destination IS NULL THEN MAP {'destination': 'no match'} END,
               CASE WHEN flags IS NULL THEN MAP {'flags': 'no match'} END,
               CASE WHEN length IS NULL THEN MAP {'length': 'no match'} END], lambda x: x IS NOT NULL) AS errors
FROM row_parsed

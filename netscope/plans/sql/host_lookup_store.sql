-- uses: packets
WITH sides AS (
  SELECT UNNEST([source, destination]) AS endpoint, * FROM typed)
SELECT DISTINCT array_to_string(string_split(endpoint, '.')[1:4], '.') AS host,
  capture_date, ts, line_id, sensor, source, destination, flags, length
FROM sides WHERE len(string_split(endpoint, '.')) >= 4

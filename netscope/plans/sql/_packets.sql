-- One row per line_id with the five packet fields, then typed packets.
feed AS (SELECT DISTINCT * FROM packet_lines),
parsed AS (
  SELECT line_id, sensor, capture_date, value,
    CASE WHEN regexp_matches(value, '(\d{2}:\d{2}:\d{2}.\d+)\s') THEN regexp_extract(value, '(\d{2}:\d{2}:\d{2}.\d+)\s', 1) END AS time,
    CASE WHEN regexp_matches(value, '\s([\d\.]+)\s>') THEN regexp_extract(value, '\s([\d\.]+)\s>', 1) END AS source,
    CASE WHEN regexp_matches(value, '>\s([\d\.]+):') THEN regexp_extract(value, '>\s([\d\.]+):', 1) END AS destination,
    CASE WHEN regexp_matches(value, 'Flags \[([^\]]+)\]') THEN regexp_extract(value, 'Flags \[([^\]]+)\]', 1) END AS flags,
    CASE WHEN regexp_matches(value, 'length\s(\d*)') THEN regexp_extract(value, 'length\s(\d*)', 1) END AS length
  FROM feed),
typed AS (
  SELECT line_id, sensor, capture_date, source, destination, flags,
    TRY_CAST(length AS BIGINT) AS length,
    CASE WHEN regexp_matches(time, '^\d{2}.\d{2}.\d{2}.\d+$')
          AND CAST(substr(time, 1, 2) AS INT) <= 23 AND CAST(substr(time, 4, 2) AS INT) <= 59
          AND CAST(substr(time, 7, 2) AS INT) <= 59
         THEN CAST(capture_date AS TIMESTAMP) + to_microseconds(
              CAST(substr(time, 1, 2) AS BIGINT) * 3600000000 + CAST(substr(time, 4, 2) AS BIGINT) * 60000000
              + CAST(substr(time, 7, 2) AS BIGINT) * 1000000 + CAST(rpad(substr(time, 10, 6), 6, '0') AS BIGINT))
    END AS ts,
    CASE flags WHEN '.' THEN 'A' WHEN 'S' THEN 'S' WHEN 'S.' THEN 'S' WHEN 'R' THEN 'R' WHEN 'R.' THEN 'R'
               WHEN 'P.' THEN 'P' WHEN 'F.' THEN 'F' ELSE flags END AS flag_group
  FROM parsed)

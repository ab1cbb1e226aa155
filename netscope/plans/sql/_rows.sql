-- Every feed row parsed, redelivered copies kept.
row_parsed AS (
  SELECT line_id, sensor, capture_date,
    CASE WHEN regexp_matches(value, '(\d{2}:\d{2}:\d{2}.\d+)\s') THEN regexp_extract(value, '(\d{2}:\d{2}:\d{2}.\d+)\s', 1) END AS time,
    CASE WHEN regexp_matches(value, '\s([\d\.]+)\s>') THEN regexp_extract(value, '\s([\d\.]+)\s>', 1) END AS source,
    CASE WHEN regexp_matches(value, '>\s([\d\.]+):') THEN regexp_extract(value, '>\s([\d\.]+):', 1) END AS destination,
    CASE WHEN regexp_matches(value, 'Flags \[([^\]]+)\]') THEN regexp_extract(value, 'Flags \[([^\]]+)\]', 1) END AS flags,
    CASE WHEN regexp_matches(value, 'length\s(\d*)') THEN regexp_extract(value, 'length\s(\d*)', 1) END AS length
  FROM packet_lines)

WITH l AS (
  SELECT line_id, TRY_CAST(CASE WHEN regexp_matches(value, 'length\s(\d*)') THEN regexp_extract(value, 'length\s(\d*)', 1) END AS BIGINT) AS length
  FROM packet_lines)
SELECT line_id, length, MAX(length) OVER (PARTITION BY line_id) AS max_length FROM l

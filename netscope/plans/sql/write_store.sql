-- uses: rows
SELECT line_id, sensor, capture_date,
  CASE WHEN regexp_matches(time, '^\d{2}.\d{2}.\d{2}.\d+$')
        AND CAST(substr(time, 1, 2) AS INT) <= 23 AND CAST(substr(time, 4, 2) AS INT) <= 59
        AND CAST(substr(time, 7, 2) AS INT) <= 59
       THEN CAST(capture_date AS TIMESTAMP) + to_microseconds(
            CAST(substr(time, 1, 2) AS BIGINT) * 3600000000 + CAST(substr(time, 4, 2) AS BIGINT) * 60000000
            + CAST(substr(time, 7, 2) AS BIGINT) * 1000000 + CAST(rpad(substr(time, 10, 6), 6, '0') AS BIGINT))
  END AS ts,
  source, destination, flags, TRY_CAST(length AS BIGINT) AS length
FROM row_parsed

-- uses: capture
WITH shipped AS (
  SELECT MIN(file_id) AS file_id, sensor, opened_at FROM capture_files GROUP BY sensor, file_name, opened_at, content),
timed AS (
  SELECT sensor, header, opened_at,
    CAST(opened_at AS DATE) + TRY_CAST(regexp_extract(header, '^\d{2}:\d{2}:\d{2}\.\d{1,6}') AS TIME) AS ts
  FROM cap_records JOIN shipped USING (file_id)),
placed AS (
  SELECT sensor, header, CASE WHEN ts <= opened_at - INTERVAL 12 HOUR THEN ts + INTERVAL 1 DAY
    WHEN ts > opened_at + INTERVAL 12 HOUR THEN ts - INTERVAL 1 DAY ELSE ts END AS ts
  FROM timed WHERE ts IS NOT NULL)
SELECT sensor, date_trunc('hour', ts) AS hour, COUNT(*) AS packets,
  CAST(SUM(COALESCE(TRY_CAST(regexp_extract(header, 'length\s(\d*)', 1) AS BIGINT), 0)) AS BIGINT) AS ip_bytes
FROM placed GROUP BY ALL

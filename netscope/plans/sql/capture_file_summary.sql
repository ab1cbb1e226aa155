-- uses: capture
WITH per_packet AS (
  SELECT file_id, COUNT(*) AS packets, COUNT(*) FILTER (WHERE NOT complete) AS incomplete,
    arg_min(CASE WHEN regexp_matches(header, '(\d{2}:\d{2}:\d{2}.\d+)\s') THEN regexp_extract(header, '(\d{2}:\d{2}:\d{2}.\d+)\s', 1) END, seq) AS first_time,
    arg_max(CASE WHEN regexp_matches(header, '(\d{2}:\d{2}:\d{2}.\d+)\s') THEN regexp_extract(header, '(\d{2}:\d{2}:\d{2}.\d+)\s', 1) END, seq) AS last_time,
    SUM(COALESCE(TRY_CAST(CASE WHEN regexp_matches(header, 'length\s(\d*)') THEN regexp_extract(header, 'length\s(\d*)', 1) END AS BIGINT), 0)) AS ip_bytes
  FROM cap_records GROUP BY file_id),
orphan AS (
  SELECT file_id, COUNT(*) AS orphans FROM cap_marked
  WHERE seq = 0 AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> '' GROUP BY file_id)
SELECT f.file_id, COALESCE(p.packets, 0) AS packets, COALESCE(p.incomplete, 0) AS incomplete,
  COALESCE(o.orphans, 0) AS orphans, p.first_time, p.last_time, CAST(COALESCE(p.ip_bytes, 0) AS BIGINT) AS ip_bytes
FROM capture_files f LEFT JOIN per_packet p USING (file_id) LEFT JOIN orphan o USING (file_id)

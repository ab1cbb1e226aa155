-- uses: capture
SELECT file_id, CAST(n AS INT) AS line_no,
  CASE WHEN regexp_matches(line, 'proto[^\(]+\((\d{1,3})\)') THEN regexp_extract(line, 'proto[^\(]+\((\d{1,3})\)', 1) END AS protocol
FROM cap_lines WHERE regexp_matches(line, '^\d{2}:\d{2}:\d{2}\.')

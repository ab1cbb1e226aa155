-- Lines of every capture file, numbered from 1, and the packets they form.
cap_split AS (
  SELECT file_id, string_split_regex(content, '\r?\n') AS parts FROM capture_files WHERE content IS NOT NULL),
cap_lines AS (
  SELECT file_id, unnest(parts) AS line, unnest(range(1, len(parts) + 1)) AS n FROM cap_split),
cap_marked AS (
  SELECT *, regexp_matches(line, '^\d{2}:\d{2}:\d{2}\.\d') AS is_header,
    SUM(CASE WHEN regexp_matches(line, '^\d{2}:\d{2}:\d{2}\.\d') THEN 1 ELSE 0 END)
      OVER (PARTITION BY file_id ORDER BY n ROWS UNBOUNDED PRECEDING) AS seq,
    LEAD(line) OVER (PARTITION BY file_id ORDER BY n) AS next_line
  FROM cap_lines),
cap_packets AS (
  SELECT file_id, CAST(seq AS INT) AS seq,
    MAX(CASE WHEN is_header THEN line END) AS header,
    COALESCE(BOOL_OR(is_header AND starts_with(next_line, '    ')), FALSE) AS complete,
    MAX(CASE WHEN is_header AND starts_with(next_line, '    ') THEN substr(next_line, 5) END) AS cont,
    string_agg(substr(line, 2), chr(10) ORDER BY n) FILTER (WHERE starts_with(line, chr(9))) AS payload
  FROM cap_marked WHERE seq > 0 GROUP BY file_id, seq),
cap_records AS (
  SELECT file_id, seq, header, complete, payload,
    CASE WHEN complete THEN header || ' ' || cont ELSE header END AS record
  FROM cap_packets)

-- uses: capture
WITH parts AS (
  SELECT file_id, seq, string_split(payload, chr(10)) AS lines,
    NULLIF(regexp_extract(record, '\s([\d\.]+)\s>', 1), '') AS source, NULLIF(regexp_extract(record, '>\s([\d\.]+):', 1), '') AS destination
  FROM cap_records WHERE payload IS NOT NULL),
requests AS (
  SELECT file_id, seq, source AS client, destination AS server, split_part(lines[1], ' ', 1) AS method, split_part(lines[1], ' ', 2) AS target,
    list_filter(lines[1:COALESCE(NULLIF(list_position(list_transform(lines, lambda x: trim(x, chr(9) || chr(13) || ' ')), ''), 0), len(lines) + 1) - 1],
                lambda x: lower(x) LIKE 'host:%')[1] AS host_line
  FROM parts WHERE regexp_full_match(lines[1], '[A-Z]+ [^ ]+ HTTP/[0-9]\.[0-9]')),
responses AS (
  SELECT file_id, seq, destination AS client, source AS server, CAST(split_part(lines[1], ' ', 2) AS INT) AS status
  FROM parts WHERE regexp_matches(lines[1], '^HTTP/[0-9]\.[0-9] [0-9]{3}( |$)')),
events AS (
  SELECT file_id, client, server, seq, 1 AS step FROM requests WHERE client IS NOT NULL AND server IS NOT NULL
  UNION ALL SELECT file_id, client, server, seq, -1 FROM responses WHERE client IS NOT NULL AND server IS NOT NULL),
level AS (
  SELECT *, SUM(step) OVER w AS waiting, COUNT(*) FILTER (WHERE step = 1) OVER w AS asked
  FROM events WINDOW w AS (PARTITION BY file_id, client, server ORDER BY seq)),
lows AS (
  SELECT *, LEAST(0, COALESCE(MIN(waiting) OVER (PARTITION BY file_id, client, server ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS low
  FROM level),
answers AS (
  SELECT q.file_id, q.seq AS request_seq, a.seq AS response_seq
  FROM lows q JOIN lows a ON q.file_id = a.file_id AND q.client = a.client AND q.server = a.server
    AND q.step = 1 AND a.step = -1 AND a.waiting >= a.low AND q.asked = a.asked - a.waiting + a.low)
SELECT COALESCE(q.file_id, a.file_id) AS file_id, q.seq AS request_seq, a.seq AS response_seq,
  COALESCE(q.client, a.client) AS client, COALESCE(q.server, a.server) AS server, q.method, q.target,
  trim(substr(q.host_line, 6), chr(9) || chr(13) || ' ') AS host, a.status
FROM requests q LEFT JOIN answers m ON m.file_id = q.file_id AND m.request_seq = q.seq
FULL JOIN responses a ON a.file_id = m.file_id AND a.seq = m.response_seq

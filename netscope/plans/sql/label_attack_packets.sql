-- uses: packets, flows
WITH hosts AS (
  SELECT line_id, ts, source, destination,
    array_to_string(string_split(source, '.')[1:4], '.') AS a, array_to_string(string_split(destination, '.')[1:4], '.') AS b
  FROM typed WHERE ts IS NOT NULL AND len(string_split(source, '.')) >= 4 AND len(string_split(destination, '.')) >= 4),
attacks AS (
  SELECT DISTINCT src_ip AS a, dst_ip AS b, upper(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, timestamp AS started,
    timestamp + to_microseconds(greatest(coalesce(flow_duration, 0), 0) * 1000) + INTERVAL 60 SECOND AS ended
  FROM flows
  WHERE flow_id IS DISTINCT FROM ' Flow ID' AND timestamp IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
    AND upper(regexp_replace(label, '^\s+|\s+$', '', 'g')) NOT IN ('', 'BENIGN')),
hits AS (
  SELECT h.line_id, list_sort(list(DISTINCT t.label)) AS attacks
  FROM hosts h JOIN attacks t
    ON ((h.a = t.a AND h.b = t.b) OR (h.a = t.b AND h.b = t.a)) AND h.ts >= t.started AND h.ts < t.ended
  GROUP BY 1)
SELECT line_id, ts, source, destination, coalesce(attacks, []) AS attacks FROM hosts LEFT JOIN hits USING (line_id)

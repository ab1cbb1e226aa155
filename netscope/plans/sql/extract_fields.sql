-- The 'terse' rule set of the rule table, written out.
WITH feed AS (SELECT DISTINCT line_id, value FROM packet_lines)
SELECT line_id,
  CASE WHEN regexp_matches(value, '(\d{2}:\d{2}:\d{2}\.\d{6})') THEN regexp_extract(value, '(\d{2}:\d{2}:\d{2}\.\d{6})', 1) END AS time,
  CASE WHEN regexp_matches(value, 'IP6? (\S+) >') THEN regexp_extract(value, 'IP6? (\S+) >', 1) END AS source,
  CASE WHEN regexp_matches(value, '> (\S+?):\s') THEN regexp_extract(value, '> (\S+?):\s', 1) END AS destination,
  CASE WHEN regexp_matches(value, 'Flags \[([^\]]*)\]') THEN regexp_extract(value, 'Flags \[([^\]]*)\]', 1) END AS flags,
  CASE WHEN regexp_matches(value, 'length (\d+)') THEN regexp_extract(value, 'length (\d+)', 1) END AS length
FROM feed

-- The 'dns' rule set of the rule table, written out, over trimmed DNS lines.
WITH feed AS (SELECT DISTINCT line_id, sensor, regexp_replace(value, '\s+$', '') AS v, value FROM packet_lines),
dns AS (SELECT * FROM feed WHERE contains(value, ' > ') AND regexp_matches(v, '\(\d+\)$'))
SELECT line_id, sensor,
  CASE WHEN regexp_matches(v, ': (\d+)[+*%-]* ') THEN regexp_extract(v, ': (\d+)[+*%-]* ', 1) END AS query_id,
  CASE WHEN regexp_matches(v, ' (A|AAAA|PTR|MX|TXT|SRV|CNAME)\? ') THEN regexp_extract(v, ' (A|AAAA|PTR|MX|TXT|SRV|CNAME)\? ', 1) END AS qtype,
  CASE WHEN regexp_matches(v, '\? (\S+) \(') THEN regexp_extract(v, '\? (\S+) \(', 1) END AS qname,
  CASE WHEN regexp_matches(v, '\((\d+)\)$') THEN regexp_extract(v, '\((\d+)\)$', 1) END AS size
FROM dns

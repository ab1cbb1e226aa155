-- Well-formed heartbeat messages with their UTC beat time.
hb_text AS (
  SELECT topic, kafka_offset, regexp_replace(value, '\s+$', '') AS v FROM heartbeats),
hb_parts AS (
  SELECT regexp_replace(topic, '-heartbeat$', '') AS instance, kafka_offset,
    regexp_extract(v, '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (?: \d|[1-3]\d) \d{2}:\d{2}:\d{2}) (UTC|CET|EST|EDT) (\d{4}): beep$', ['stamp', 'zone', 'year']) AS g
  FROM hb_text
  WHERE regexp_matches(v, '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (?: \d|[1-3]\d) \d{2}:\d{2}:\d{2} (?:UTC|CET|EST|EDT) \d{4}: beep$')),
beats AS (
  SELECT instance, kafka_offset,
    try_strptime(g.year || ' ' || replace(g.stamp, '  ', ' '), '%Y %b %d %H:%M:%S')
      - to_hours(CASE g.zone WHEN 'UTC' THEN 0 WHEN 'CET' THEN 1 WHEN 'EST' THEN -5 WHEN 'EDT' THEN -4 END) AS ts
  FROM hb_parts)

-- uses: capture
SELECT file_id, seq,
  CASE WHEN regexp_matches(record, '^(\d{2}:\d{2}:\d{2}\.\d+) IP') THEN regexp_extract(record, '^(\d{2}:\d{2}:\d{2}\.\d+) IP', 1) END AS time,
  CASE WHEN regexp_matches(record, 'ttl (\d+)') THEN regexp_extract(record, 'ttl (\d+)', 1) END AS ttl,
  CASE WHEN regexp_matches(record, '\bid (\d+),') THEN regexp_extract(record, '\bid (\d+),', 1) END AS ip_id,
  CASE WHEN regexp_matches(record, 'proto \w+ \((\d+)\)') THEN regexp_extract(record, 'proto \w+ \((\d+)\)', 1) END AS protocol,
  CASE WHEN regexp_matches(record, 'length (\d+)\)') THEN regexp_extract(record, 'length (\d+)\)', 1) END AS ip_length,
  CASE WHEN regexp_matches(record, 'Flags \[([^\]]*)\]') THEN regexp_extract(record, 'Flags \[([^\]]*)\]', 1) END AS flags,
  CASE WHEN regexp_matches(record, 'cksum 0x[0-9a-f]+ \((\w+)') THEN regexp_extract(record, 'cksum 0x[0-9a-f]+ \((\w+)', 1) END AS checksum
FROM cap_records

-- uses: packets
WITH h AS (
  SELECT CASE WHEN len(string_split(source, '.')) >= 4 THEN array_to_string(string_split(source, '.')[1:4], '.') END AS src_host,
         CASE WHEN len(string_split(destination, '.')) >= 4 THEN array_to_string(string_split(destination, '.')[1:4], '.') END AS dst_host,
         length
  FROM typed),
sides AS (
  SELECT src_host AS host, TRUE AS sent, length FROM h WHERE src_host IS NOT NULL
  UNION ALL
  SELECT dst_host, FALSE, length FROM h WHERE dst_host IS NOT NULL)
SELECT host, COUNT(*) FILTER (WHERE sent) AS packets_sent, COUNT(*) FILTER (WHERE NOT sent) AS packets_received,
  CAST(COALESCE(SUM(length) FILTER (WHERE sent), 0) AS BIGINT) AS bytes_sent,
  CAST(COALESCE(SUM(length) FILTER (WHERE NOT sent), 0) AS BIGINT) AS bytes_received
FROM sides GROUP BY host

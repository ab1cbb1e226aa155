-- uses: packets
SELECT source, destination, COUNT(*) AS packets, CAST(COALESCE(SUM(length), 0) AS BIGINT) AS bytes,
  MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM typed WHERE source IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2

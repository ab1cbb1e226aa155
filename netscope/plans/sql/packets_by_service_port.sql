-- uses: packets
SELECT string_split(destination, '.')[5] AS port, COUNT(*) AS packets, CAST(SUM(length) AS BIGINT) AS bytes,
  COUNT(DISTINCT source) AS sources
FROM typed WHERE len(string_split(destination, '.')) = 5 GROUP BY 1

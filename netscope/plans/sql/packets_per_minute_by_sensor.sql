-- uses: packets
SELECT sensor, date_trunc('minute', ts) AS minute, COUNT(*) AS packets, CAST(COALESCE(SUM(length), 0) AS BIGINT) AS bytes
FROM typed WHERE ts IS NOT NULL GROUP BY 1, 2

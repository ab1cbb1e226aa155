-- uses: packets
SELECT date_trunc('minute', ts) AS minute, CAST(COUNT(DISTINCT source) AS DOUBLE) AS sources
FROM typed WHERE ts IS NOT NULL AND source IS NOT NULL GROUP BY 1

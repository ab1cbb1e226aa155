-- uses: packets
SELECT date_trunc('minute', ts) AS minute, source, COUNT(DISTINCT line_id) AS packets
FROM typed WHERE ts IS NOT NULL AND source IS NOT NULL GROUP BY 1, 2

-- uses: packets
SELECT destination, CAST(COUNT(*) AS DOUBLE) AS packets, COUNT(*) / (SELECT COUNT(*) FROM parsed) AS share
FROM parsed WHERE destination IS NOT NULL
GROUP BY destination HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM parsed)

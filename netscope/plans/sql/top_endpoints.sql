-- uses: packets
SELECT CAST(ROW_NUMBER() OVER (ORDER BY packets DESC, endpoint) AS INT) AS rank, endpoint, packets
FROM (SELECT destination AS endpoint, COUNT(*) AS packets FROM parsed WHERE destination IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20

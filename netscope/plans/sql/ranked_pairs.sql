-- uses: packets
SELECT destination, source, packets,
  CAST(ROW_NUMBER() OVER (PARTITION BY destination ORDER BY packets DESC, source ASC NULLS LAST) AS INT) AS rank
FROM (SELECT destination, source, COUNT(*) AS packets FROM parsed WHERE destination IS NOT NULL GROUP BY 1, 2)

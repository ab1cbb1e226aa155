-- uses: packets
SELECT destination, source, COUNT(*) AS packets FROM parsed WHERE destination IS NOT NULL GROUP BY destination, source

-- uses: packets
SELECT destination, COUNT(destination) AS packets FROM parsed GROUP BY destination

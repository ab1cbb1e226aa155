-- uses: packets
SELECT source, COUNT(source) AS packets FROM parsed GROUP BY source

-- uses: packets
SELECT destination, flag_group, COUNT(*) AS packets,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY destination) AS share
FROM typed WHERE destination IS NOT NULL AND flag_group IS NOT NULL GROUP BY 1, 2

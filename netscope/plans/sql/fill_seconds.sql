-- uses: packets
WITH c AS (SELECT date_trunc('second', ts) AS second, COUNT(*) AS packets FROM typed WHERE ts IS NOT NULL GROUP BY 1),
spine AS (SELECT unnest(generate_series((SELECT MIN(second) FROM c), (SELECT MAX(second) FROM c), INTERVAL 1 SECOND)) AS second)
SELECT spine.second, COALESCE(c.packets, 0) AS packets FROM spine LEFT JOIN c USING (second)

-- uses: packets
SELECT date_trunc('second', ts) AS second, flag_group, CAST(SUM(length) AS BIGINT) AS bytes
FROM typed WHERE destination IN ('203.0.113.10.443') GROUP BY 1, 2

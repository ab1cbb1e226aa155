-- uses: packets
SELECT date_trunc('second', ts) AS second, flag_group, CAST(SUM(length) AS BIGINT) AS bytes
FROM typed GROUP BY 1, 2

-- uses: packets
SELECT 'source' AS sheet, source AS k1, CAST(NULL AS VARCHAR) AS k2, COUNT(source) AS value FROM typed GROUP BY source
UNION ALL
SELECT 'destination', destination, NULL, COUNT(destination) FROM typed GROUP BY destination
UNION ALL
SELECT 'pair', destination, source, COUNT(*) FROM typed WHERE destination IS NOT NULL GROUP BY destination, source
UNION ALL
SELECT 'length', strftime(date_trunc('second', ts), '%Y-%m-%d %H:%M:%S'), flag_group, CAST(SUM(length) AS BIGINT)
FROM typed GROUP BY 2, 3

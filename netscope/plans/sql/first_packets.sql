-- uses: packets
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ts, line_id) AS INT) AS rn, line_id, sensor, ts, source, destination, flags, length
FROM typed WHERE ts IS NOT NULL QUALIFY rn <= 1000

-- uses: packets
WITH o AS (
  SELECT t.sensor, s.mgmt_ip,
    CASE WHEN s.mgmt_ip IS NOT NULL THEN
      COALESCE(array_to_string(string_split(t.source, '.')[1:4], '.') = s.mgmt_ip AND string_split(t.source, '.')[5] = CAST(s.ssh_port AS VARCHAR), FALSE)
      OR COALESCE(array_to_string(string_split(t.destination, '.')[1:4], '.') = s.mgmt_ip AND string_split(t.destination, '.')[5] = CAST(s.ssh_port AS VARCHAR), FALSE)
    END AS own
  FROM typed t LEFT JOIN sensors s USING (sensor)),
per AS (SELECT sensor, COUNT(*) AS packets, SUM(CAST(own AS BIGINT)) AS own_n FROM o GROUP BY sensor)
SELECT s.sensor, COALESCE(per.packets, 0) AS packets,
  CASE WHEN s.mgmt_ip IS NOT NULL THEN CAST(COALESCE(per.own_n, 0) AS BIGINT) END AS own,
  CASE WHEN COALESCE(per.packets, 0) > 0 AND s.mgmt_ip IS NOT NULL THEN COALESCE(per.own_n, 0) / per.packets END AS share
FROM sensors s LEFT JOIN per USING (sensor)

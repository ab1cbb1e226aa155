-- uses: packets
SELECT t.line_id, t.sensor, t.ts, t.source, t.destination, t.flags, t.length
FROM typed t LEFT JOIN sensors s USING (sensor)
WHERE NOT COALESCE(s.mgmt_ip IS NOT NULL AND (
      COALESCE(array_to_string(string_split(t.source, '.')[1:4], '.') = s.mgmt_ip AND string_split(t.source, '.')[5] = CAST(s.ssh_port AS VARCHAR), FALSE)
   OR COALESCE(array_to_string(string_split(t.destination, '.')[1:4], '.') = s.mgmt_ip AND string_split(t.destination, '.')[5] = CAST(s.ssh_port AS VARCHAR), FALSE)), FALSE)

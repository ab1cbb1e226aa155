SELECT COUNT(*) AS rows, COUNT(DISTINCT line_id) AS packets FROM packet_lines

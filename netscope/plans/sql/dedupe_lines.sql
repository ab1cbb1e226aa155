SELECT DISTINCT line_id, sensor, capture_date, received_at, value FROM packet_lines

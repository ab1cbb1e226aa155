SELECT DISTINCT 'packets' AS topic, sensor AS key, value, line_id FROM packet_lines WHERE value IS NOT NULL

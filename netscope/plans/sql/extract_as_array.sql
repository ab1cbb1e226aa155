-- uses: packets
SELECT line_id, [time, source, destination, flags, length] AS fields FROM parsed

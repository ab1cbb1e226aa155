-- uses: packets
SELECT line_id, sensor, ts, source, destination, flags, length FROM typed

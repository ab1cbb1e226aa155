-- uses: packets
SELECT line_id, flags, flag_group FROM typed

-- uses: capture
SELECT file_id, seq, record, payload, complete FROM cap_records

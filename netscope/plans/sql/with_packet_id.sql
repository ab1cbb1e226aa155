-- uses: capture
SELECT CAST(file_id AS VARCHAR) || '-' || CAST(seq AS VARCHAR) AS packet_id, file_id, seq, record FROM cap_records

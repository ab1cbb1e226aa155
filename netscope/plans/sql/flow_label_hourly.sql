-- uses: flows
SELECT date_trunc('hour', timestamp) AS hour, upper(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label,
  COUNT(*) AS flows, CAST(COALESCE(SUM(fwd + bwd), 0) AS BIGINT) AS bytes, COUNT(DISTINCT src_ip) AS sources
FROM flows
WHERE flow_id IS DISTINCT FROM ' Flow ID' AND timestamp IS NOT NULL AND label IS NOT NULL
GROUP BY 1, 2

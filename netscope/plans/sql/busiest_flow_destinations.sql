-- uses: flows
SELECT CAST(ROW_NUMBER() OVER (ORDER BY bytes DESC, dst_ip, dst_port) AS INT) AS rank, dst_ip, dst_port, flows, bytes
FROM (SELECT dst_ip, dst_port, COUNT(*) AS flows, SUM(fwd + bwd) AS bytes FROM flows
      WHERE flow_id IS DISTINCT FROM ' Flow ID'
        AND timestamp >= TIMESTAMP '2024-03-05 00:00:00' AND timestamp < TIMESTAMP '2024-03-06 00:00:00'
        AND dst_ip IS NOT NULL AND dst_port IS NOT NULL AND fwd IS NOT NULL AND bwd IS NOT NULL
      GROUP BY 1, 2)
QUALIFY rank <= 20

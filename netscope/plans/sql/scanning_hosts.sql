-- uses: packets
WITH a AS (
  SELECT array_to_string(string_split(source, '.')[1:4], '.') AS host, destination, ts FROM typed
  WHERE ts IS NOT NULL AND flags = 'S' AND len(string_split(source, '.')) = 5 AND len(string_split(destination, '.')) = 5),
w AS (
  SELECT s.host, s.ts AS window_start, COUNT(DISTINCT a.destination) AS services, COUNT(*) AS attempts
  FROM (SELECT DISTINCT host, ts FROM a) s JOIN a ON a.host = s.host AND a.ts >= s.ts AND a.ts < s.ts + INTERVAL 1 HOUR
  GROUP BY 1, 2)
SELECT host, services, window_start, attempts FROM w
QUALIFY row_number() OVER (PARTITION BY host ORDER BY services DESC, window_start) = 1

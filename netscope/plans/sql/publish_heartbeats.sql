-- uses: beats
SELECT instance || '-heartbeat' AS topic,
  strftime(ts, '%a %b ') || lpad(CAST(day(ts) AS VARCHAR), 2, ' ') || strftime(ts, ' %H:%M:%S') || ' UTC ' || strftime(ts, '%Y') || ': beep' AS value,
  kafka_offset
FROM beats WHERE ts IS NOT NULL

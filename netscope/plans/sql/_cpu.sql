-- Usable mpstat snapshots with their idle percentage (decimal comma accepted).
cpu_lines AS (
  SELECT snapshot_id, instance, collected_at, string_split(output, chr(10)) AS l FROM cpu_snapshots),
cpu_tok AS (
  SELECT snapshot_id, instance, collected_at, len(l) AS n,
    string_split_regex(regexp_replace(l[3], '^\s+|\s+$', '', 'g'), '[ \t]+') AS h,
    string_split_regex(regexp_replace(l[4], '^\s+|\s+$', '', 'g'), '[ \t]+') AS v
  FROM cpu_lines),
cpu_ok AS (
  SELECT snapshot_id, instance, collected_at,
    TRY_CAST(replace(v[list_position(list_transform(h, lambda x: replace(x, '%', '')), 'idle')], ',', '.') AS DOUBLE) AS idle
  FROM cpu_tok WHERE n >= 4 AND len(h) = len(v))

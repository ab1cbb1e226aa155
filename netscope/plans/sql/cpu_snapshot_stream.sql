WITH s AS (
  SELECT snapshot_id, instance, string_split(output, chr(10)) AS l FROM cpu_snapshots WHERE output IS NOT NULL),
t AS (
  SELECT snapshot_id, instance, l,
    string_split_regex(regexp_replace(l[3], '^\s+|\s+$', '', 'g'), '[ \t]+') AS h,
    string_split_regex(regexp_replace(l[4], '^\s+|\s+$', '', 'g'), '[ \t]+') AS v
  FROM s WHERE len(l) >= 4),
ok AS (
  SELECT *, range(1, len(h) + 1) AS idx, list_transform(h, lambda x: replace(x, '%', '')) AS keys
  FROM t WHERE len(h) = len(v)),
picked AS (
  SELECT *,
    list_filter(idx, lambda i: contains(h[i], ':')) AS time_idx,
    list_filter(idx, lambda i: NOT contains(h[i], ':') AND contains(h[i], 'M')) AS ampm_idx,
    list_filter(idx, lambda i: NOT contains(h[i], ':') AND NOT contains(h[i], 'M') AND list_position(keys, keys[i]) = i) AS metric_idx
  FROM ok)
SELECT snapshot_id, instance,
  CASE WHEN regexp_matches(l[1], '(\d{2}/\d{2}/\d{4})') THEN regexp_extract(l[1], '(\d{2}/\d{2}/\d{4})', 1) END AS date,
  CASE WHEN len(time_idx) > 0 THEN v[time_idx[-1]] END AS time,
  CASE WHEN len(ampm_idx) > 0 THEN v[ampm_idx[-1]] END AS ampm,
  map_from_entries(list_transform(metric_idx, lambda i: {'k': keys[i], 'v': v[i]})) AS metrics
FROM picked

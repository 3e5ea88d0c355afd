WITH s AS (
  SELECT line_id, file_name,
         regexp_split_to_array(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' +') AS tok
  FROM libsvm_lines
  WHERE regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(value, '^\s+|\s+$', '', 'g'), '#')
),
p AS (
  SELECT line_id, file_name, tok[1] AS label_text, tok[2:] AS pairs,
         list_transform(tok[2:], lambda x: try_cast(regexp_extract(x, '^([0-9]+):', 1) AS INTEGER)) AS idx,
         list_transform(tok[2:], lambda x: try_cast(regexp_extract(x, ':(.*)$', 1) AS DOUBLE)) AS vals
  FROM s
),
ok AS (
  SELECT line_id, file_name, CAST(label_text AS DOUBLE) AS label,
         list_transform(idx, lambda i: i - 1) AS indices, vals
  FROM p
  WHERE regexp_full_match(label_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND list_bool_and(list_transform(pairs, lambda x: regexp_full_match(x, '([0-9]+):([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)')))
    AND NOT list_contains(idx, 0)
    AND idx = list_sort(list_distinct(idx))
    AND list_bool_and(list_transform(idx, lambda i: i IS NOT NULL))
)
SELECT line_id, file_name, label, indices, vals,
       CAST(max(coalesce(list_max(indices) + 1, 0)) OVER (PARTITION BY file_name) AS INTEGER) AS num_features
FROM ok

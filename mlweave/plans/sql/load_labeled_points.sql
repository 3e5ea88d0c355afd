WITH s AS (
  SELECT line_id, file_name, value, string_split(value, ',') AS p,
         string_split(string_split(value, ',')[2], ' ') AS f
  FROM labeled_lines WHERE file_name IN ('regression.data', 'counts.data')
),
w AS (
  SELECT file_name, arg_min(n, (-c, n)) AS width FROM (
    SELECT file_name, len(f) AS n, count(*) AS c FROM s GROUP BY 1, 2) GROUP BY 1
)
SELECT line_id, file_name, CAST(p[1] AS DOUBLE) AS label,
       list_transform(f, lambda x: CAST(x AS DOUBLE)) AS features
FROM s JOIN w USING (file_name)
WHERE value <> '' AND len(p) = 2 AND len(f) = width
  AND regexp_full_match(p[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))

WITH s AS (
  SELECT line_id, string_split(regexp_replace(value, '^ +| +$', '', 'g'), ' ') AS f
  FROM term_count_lines
),
w AS (
  SELECT arg_min(n, (-c, n)) AS width FROM (
    SELECT len(f) AS n, count(*) AS c FROM s GROUP BY 1)
)
SELECT row_number() OVER (ORDER BY line_id) - 1 AS doc_id, line_id,
       list_transform(f, lambda x: CAST(x AS DOUBLE)) AS counts
FROM s, w
WHERE len(f) = width
  AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[0-9]+')))

SELECT line_id, CAST(p[1] AS DOUBLE) AS label, CAST(p[2] AS DOUBLE) AS feature,
       1.0::DOUBLE AS weight
FROM (SELECT line_id, string_split(value, ',') AS p FROM labeled_lines
      WHERE file_name = 'isotonic.data')
WHERE len(p) = 2
  AND regexp_full_match(p[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND regexp_full_match(p[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')

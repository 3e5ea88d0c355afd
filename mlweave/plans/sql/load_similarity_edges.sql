SELECT line_id, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst,
       CAST(f[3] AS DOUBLE) AS weight
FROM (SELECT line_id, string_split(value, ' ') AS f FROM edge_lines)
WHERE len(f) = 3
  AND regexp_full_match(f[1], '[+-]?[0-9]+')
  AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND CAST(f[3] AS DOUBLE) >= 0

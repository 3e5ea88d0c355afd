-- Every feed line with its '::' fields (trailing empty fields dropped) and
-- the reason it is invalid (NULL when valid).
SELECT line_id, file_name, value, fl,
       CASE WHEN value = '' THEN 'empty'
            WHEN len(fl) <> 4 THEN 'field_count'
            WHEN regexp_full_match(fl[1], '[+-]?[0-9]+')
             AND regexp_full_match(fl[2], '[+-]?[0-9]+')
             AND regexp_full_match(fl[3], '[+-]?[0-9]+(\.[0-9]+)?')
             AND regexp_full_match(fl[4], '[+-]?[0-9]+')
             AND try_cast(fl[1] AS BIGINT) IS NOT NULL
             AND try_cast(fl[2] AS BIGINT) IS NOT NULL
             AND try_cast(fl[4] AS BIGINT) IS NOT NULL THEN NULL
            ELSE 'bad_number' END AS reason
FROM (
  SELECT line_id, file_name, value,
         p[1:coalesce(list_max(list_transform(p, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0)] AS fl
  FROM (SELECT line_id, file_name, value, string_split(value, '::') AS p FROM rating_feed)
)

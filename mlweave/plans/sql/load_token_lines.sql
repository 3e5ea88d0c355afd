SELECT line_id,
       CASE WHEN value = '' THEN ['']
            ELSE p[1:coalesce(list_max(list_transform(p, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0)]
       END AS tokens
FROM (SELECT line_id, value, string_split(value, ' ') AS p FROM text_lines)

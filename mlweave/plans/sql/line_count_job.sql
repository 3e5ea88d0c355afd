SELECT count(*) AS n_lines,
       count(*) FILTER (WHERE contains(value, 'a')) AS n_with_a,
       count(*) FILTER (WHERE contains(value, 'b')) AS n_with_b
FROM text_lines

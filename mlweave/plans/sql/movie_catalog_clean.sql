WITH t AS (
  SELECT movie_id, year,
         regexp_replace(title, '^\s+|\s+$', '', 'g') AS t1,
         CASE WHEN genres IS NULL THEN []::VARCHAR[]
              ELSE list_filter(genres, lambda x, i: list_position(genres, x) = i) END AS gl
  FROM movies
)
SELECT movie_id,
       regexp_replace(regexp_replace(t1, ' \(([0-9]{4})\)$', ''), '^\s+|\s+$', '', 'g') AS title_clean,
       CASE WHEN regexp_matches(t1, ' \(([0-9]{4})\)$')
            THEN CAST(regexp_extract(t1, ' \(([0-9]{4})\)$', 1) AS INTEGER) END AS title_year,
       gl AS genre_list,
       CAST(len(gl) AS INTEGER) AS n_genres,
       year
FROM t

SELECT user_id, movie_id, rating, rated_at, loaded_at, client, n_rows
FROM (
  SELECT *,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY rated_at DESC, loaded_at DESC, rating DESC,
                                     client ASC NULLS LAST) AS rn
  FROM ratings WHERE rating IS NOT NULL
) WHERE rn = 1

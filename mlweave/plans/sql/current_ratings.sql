-- Current rating per (user, movie): latest rated_at, then loaded_at, then rating.
SELECT user_id, movie_id, rating, rated_at, loaded_at
FROM (
  SELECT user_id, movie_id, rating, rated_at, loaded_at,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL
) WHERE rn = 1

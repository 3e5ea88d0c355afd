SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id

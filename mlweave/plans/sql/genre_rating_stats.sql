WITH cur AS ({current_ratings}),
mg AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movies),
ms AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM cur GROUP BY movie_id)
SELECT genre, count(*) AS n_movies, count(ms.n) AS n_rated_movies,
       coalesce(sum(ms.n), 0) AS n_ratings, sum(ms.s) / sum(ms.n) AS avg_rating
FROM mg LEFT JOIN ms USING (movie_id)
GROUP BY genre

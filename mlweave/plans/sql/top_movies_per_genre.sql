WITH cur AS ({current_ratings}),
mg AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movies),
ms AS (SELECT movie_id, count(*) AS n, avg(rating) AS a FROM cur GROUP BY movie_id),
ranked AS (
  SELECT mg.genre, mg.movie_id, m.title, ms.n AS n_ratings, ms.a AS avg_rating,
         row_number() OVER (PARTITION BY mg.genre ORDER BY ms.n DESC, mg.movie_id) AS rank
  FROM mg JOIN ms USING (movie_id) JOIN movies m USING (movie_id)
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, n_ratings, avg_rating
FROM ranked WHERE rank <= 10

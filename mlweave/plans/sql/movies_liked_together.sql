WITH liked AS (SELECT user_id, movie_id FROM (
  {current_ratings}
) WHERE rating >= 4),
per_movie AS (SELECT movie_id, count(*) AS n FROM liked GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_both
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY ALL HAVING count(*) >= 10)
SELECT p.movie_id, p.other_movie_id, p.n_both, p.n_both / m.n AS confidence,
       (p.n_both / m.n) / (o.n / (SELECT count(DISTINCT user_id) FROM liked)) AS lift
FROM pairs p JOIN per_movie m ON m.movie_id = p.movie_id
JOIN per_movie o ON o.movie_id = p.other_movie_id

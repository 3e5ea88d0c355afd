WITH cur AS ({current_ratings})
SELECT s.movie_id, m.title, s.n_ratings, s.avg_rating, s.stddev_rating,
       s.min_rating, s.max_rating
FROM (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
             stddev_samp(rating) AS stddev_rating, min(rating) AS min_rating,
             max(rating) AS max_rating
      FROM cur GROUP BY movie_id) s
LEFT JOIN movies m USING (movie_id)

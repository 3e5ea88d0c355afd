WITH cur AS ({current_ratings})
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM cur GROUP BY user_id

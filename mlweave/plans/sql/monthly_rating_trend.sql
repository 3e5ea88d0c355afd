WITH cur AS ({current_ratings})
SELECT strftime(timezone('UTC', rated_at), '%Y-%m') AS month, count(*) AS n_ratings,
       avg(rating) AS avg_rating, count(DISTINCT user_id) AS n_users
FROM cur GROUP BY 1

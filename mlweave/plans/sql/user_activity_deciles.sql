WITH cur AS ({current_ratings}),
u AS (SELECT user_id, count(*) AS n FROM cur GROUP BY user_id),
r AS (SELECT n, row_number() OVER (ORDER BY n DESC, user_id) AS rk,
             count(*) OVER () AS total_users, sum(n) OVER () AS total_ratings
      FROM u)
SELECT CAST(floor((rk - 1) * 10 / total_users) + 1 AS INTEGER) AS decile,
       count(*) AS n_users, sum(n) AS n_ratings, min(n) AS min_user_ratings,
       max(n) AS max_user_ratings, sum(n) / max(total_ratings) AS share
FROM r GROUP BY 1

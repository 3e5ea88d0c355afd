WITH snap AS ({ratings_current_snapshot}),
c AS (SELECT client, count(*) AS n_ratings, avg(rating) AS avg_rating FROM snap GROUP BY client)
SELECT client, n_ratings, avg_rating, n_ratings / (SELECT sum(n_ratings) FROM c) AS share FROM c

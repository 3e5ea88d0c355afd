SELECT 'rows' AS check_name, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM ratings)
                                - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'rerated_pairs', count(*) FROM (
    SELECT user_id, movie_id FROM ratings WHERE rating IS NOT NULL
    GROUP BY user_id, movie_id HAVING count(DISTINCT rating) > 1)
UNION ALL SELECT 'late_rows', count(*) FROM ratings
    WHERE loaded_at > rated_at + INTERVAL 24 HOUR
UNION ALL SELECT 'unknown_movie', count(*) FROM ratings
    WHERE movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'null_client', count(*) FROM ratings WHERE client IS NULL
UNION ALL SELECT 'odd_rating', count(*) FROM ratings
    WHERE rating IS NOT NULL AND (rating < 0.5 OR rating > 5.0 OR rating * 2 <> floor(rating * 2))

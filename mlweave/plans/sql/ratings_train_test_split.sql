WITH cur AS ({current_ratings})
SELECT user_id, movie_id, rating,
       CAST(('0x' || substr(md5(concat_ws(':', '11', user_id, movie_id)), 1, 8)) AS BIGINT)
         / 4294967296.0 < 0.4 AS in_test
FROM cur

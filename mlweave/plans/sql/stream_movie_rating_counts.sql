SELECT CAST(fl[2] AS BIGINT) AS movie_id, count(*) AS n_lines,
       sum(CAST(fl[3] AS DOUBLE)) AS sum_rating,
       sum(CAST(fl[3] AS DOUBLE)) / count(*) AS avg_rating
FROM ({feed_classified}) WHERE reason IS NULL
GROUP BY 1

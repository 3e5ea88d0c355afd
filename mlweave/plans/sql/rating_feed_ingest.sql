SELECT line_id, file_name, CAST(fl[1] AS BIGINT) AS user_id,
       CAST(fl[2] AS BIGINT) AS movie_id, CAST(fl[3] AS DOUBLE) AS rating,
       to_timestamp(CAST(fl[4] AS BIGINT)) AS rated_at
FROM ({feed_classified}) WHERE reason IS NULL

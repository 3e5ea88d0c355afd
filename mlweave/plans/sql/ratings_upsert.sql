WITH cur AS ({current_ratings}),
feed AS (
  SELECT line_id, CAST(fl[1] AS BIGINT) AS user_id, CAST(fl[2] AS BIGINT) AS movie_id,
         CAST(fl[3] AS DOUBLE) AS rating, to_timestamp(CAST(fl[4] AS BIGINT)) AS rated_at
  FROM ({feed_classified}) WHERE reason IS NULL
),
cand AS (
  SELECT user_id, movie_id, rating, rated_at, 'log' AS source, 0 AS is_feed,
         NULL::BIGINT AS line_id, loaded_at FROM cur
  UNION ALL
  SELECT user_id, movie_id, rating, rated_at, 'feed', 1, line_id, NULL::TIMESTAMPTZ FROM feed
)
SELECT user_id, movie_id, rating, rated_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
      ORDER BY rated_at DESC, is_feed DESC, line_id DESC NULLS LAST,
               loaded_at DESC NULLS LAST, rating DESC) AS rn
  FROM cand) WHERE rn = 1

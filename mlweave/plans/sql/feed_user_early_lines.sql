WITH c AS (
  SELECT CAST(fl[1] AS BIGINT) AS user_id, CAST(fl[4] AS BIGINT) AS epoch,
         epoch(CAST(regexp_extract(file_name, 'ratings-([0-9]{4}-[0-9]{2}-[0-9]{2})\.dat', 1) AS DATE)) AS day_start
  FROM ({feed_classified}) WHERE reason IS NULL
)
SELECT user_id, count(*) AS n_lines,
       count(*) FILTER (WHERE epoch < day_start) AS n_early,
       count(*) FILTER (WHERE epoch < day_start) / count(*) AS early_share,
       min(to_timestamp(epoch)) FILTER (WHERE epoch < day_start) AS first_early_rated_at
FROM c GROUP BY user_id

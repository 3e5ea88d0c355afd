WITH c AS (
  SELECT *, CASE WHEN reason IS NULL THEN CAST(fl[4] AS BIGINT) END AS epoch
  FROM ({feed_classified})
)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
       count(*) - count(DISTINCT value) AS n_repeated,
       count(*) FILTER (WHERE reason IS NULL AND epoch < epoch(CAST(
           regexp_extract(file_name, 'ratings-([0-9]{4}-[0-9]{2}-[0-9]{2})\.dat', 1) AS DATE))) AS n_early,
       min(to_timestamp(epoch)) AS min_rated_at,
       max(to_timestamp(epoch)) AS max_rated_at
FROM c GROUP BY file_name

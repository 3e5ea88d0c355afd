WITH cur AS ({current_ratings}),
raw AS (SELECT rating, count(*) AS n_rows FROM ratings GROUP BY rating),
c AS (SELECT rating, count(*) AS n_current FROM cur GROUP BY rating)
SELECT raw.rating, raw.n_rows, coalesce(c.n_current, 0) AS n_current
FROM raw LEFT JOIN c ON raw.rating IS NOT DISTINCT FROM c.rating

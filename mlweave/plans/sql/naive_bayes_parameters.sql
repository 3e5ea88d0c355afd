WITH p AS (
  SELECT * FROM ({load_labeled_points})
  WHERE file_name = 'counts.data'
    AND list_bool_and(list_transform(features, lambda v: v >= 0))
),
t AS (SELECT label, unnest(features) AS v, generate_subscripts(features, 1) - 1 AS feature FROM p),
s AS (SELECT label, feature, sum(v) AS s_cj FROM t GROUP BY label, feature),
c AS (SELECT label, count(*) AS n_c FROM p GROUP BY label)
SELECT s.label, CAST(s.feature AS INTEGER) AS feature,
       ln((c.n_c + 1) / ((SELECT count(*) FROM p) + (SELECT count(*) FROM c))) AS log_prior,
       ln((s.s_cj + 1) / (sum(s.s_cj) OVER (PARTITION BY s.label)
                          + count(*) OVER (PARTITION BY s.label))) AS log_theta
FROM s JOIN c USING (label)

-- Isotonic fit at the i-th distinct feature: the maximum over a <= i of the
-- minimum over b >= i of the weighted mean label of distinct features a..b.
WITH w AS ({load_weighted_points}),
d AS (SELECT feature, count(*) AS n, sum(label) AS s,
             row_number() OVER (ORDER BY feature) AS i
      FROM w GROUP BY feature),
c AS (SELECT *, sum(n) OVER (ORDER BY i) AS cn, sum(s) OVER (ORDER BY i) AS cs FROM d),
r AS (SELECT a.i AS a, b.i AS b, (b.cs - a.cs + a.s) / (b.cn - a.cn + a.n) AS m
      FROM c a JOIN c b ON a.i <= b.i),
mins AS (SELECT x.i, r.a, min(r.m) AS mn
         FROM d x JOIN r ON r.a <= x.i AND r.b >= x.i GROUP BY x.i, r.a)
SELECT d.feature, max(mins.mn) AS fitted, d.n AS n_rows
FROM d JOIN mins USING (i) GROUP BY d.feature, d.n

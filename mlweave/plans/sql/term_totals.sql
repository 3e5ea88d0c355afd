WITH docs AS ({load_term_count_docs}),
t AS (SELECT doc_id, unnest(counts) AS c, generate_subscripts(counts, 1) - 1 AS term FROM docs)
SELECT CAST(term AS INTEGER) AS term, sum(c) AS total_count,
       count(*) FILTER (WHERE c > 0) AS n_docs,
       (SELECT count(*) FROM docs) AS n_docs_all
FROM t GROUP BY term

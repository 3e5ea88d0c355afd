WITH t AS (SELECT unnest(tokens) AS word FROM ({load_token_lines})),
c AS (SELECT word, count(*) AS n FROM t GROUP BY word HAVING count(*) >= 5)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word COLLATE "binary") AS INTEGER) AS rank
FROM c

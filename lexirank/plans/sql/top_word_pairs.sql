-- uses: corpus_tokens, corpus_pairs
-- The 100 most frequent pairs, ties to the smaller pair in byte order.
SELECT CAST(row_number() OVER (ORDER BY n DESC, pair) AS INTEGER) AS position, pair, n
FROM (SELECT pair, count(*) AS n FROM corpus_pairs GROUP BY pair)
QUALIFY position <= 100

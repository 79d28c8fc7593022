-- uses: corpus_tokens
-- The 100 most frequent terms, ties to the smaller term in byte order.
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS position, term, n
FROM (SELECT term, count(*) AS n FROM corpus_tokens GROUP BY term)
QUALIFY position <= 100

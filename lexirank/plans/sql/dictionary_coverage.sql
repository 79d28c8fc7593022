-- uses: corpus_tokens, dictionary_terms
-- Every dictionary term with its corpus count, zero included.
SELECT d.term, coalesce(c.n, 0) AS n, coalesce(c.n, 0) > 0 AS in_corpus
FROM dictionary_terms d
LEFT JOIN (SELECT term, count(*) AS n FROM corpus_tokens GROUP BY term) c ON c.term = d.term

-- uses: corpus_tokens, dictionary_terms
-- Corpus counts of dictionary terms; absent terms get no row.
SELECT term, count(*) AS n FROM corpus_tokens
WHERE term IN (SELECT term FROM dictionary_terms)
GROUP BY term

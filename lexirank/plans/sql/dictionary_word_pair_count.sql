-- uses: corpus_tokens, corpus_pairs, dictionary_terms
-- Pairs whose two tokens are both dictionary terms.
SELECT pair, count(*) AS n FROM corpus_pairs
WHERE first IN (SELECT term FROM dictionary_terms) AND second IN (SELECT term FROM dictionary_terms)
GROUP BY pair

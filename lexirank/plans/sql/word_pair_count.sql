-- uses: corpus_tokens, corpus_pairs
-- Frequency of every adjacent pair.
SELECT pair, count(*) AS n FROM corpus_pairs GROUP BY pair

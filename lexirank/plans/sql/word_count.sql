-- uses: corpus_tokens
-- Frequency of every byte-exact corpus term.
SELECT term, count(*) AS n FROM corpus_tokens GROUP BY term

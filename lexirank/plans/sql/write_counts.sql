-- uses: corpus_tokens
-- The written count lines: term, TAB, count.
SELECT term || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM corpus_tokens GROUP BY term

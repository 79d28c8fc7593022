-- uses: corpus_tokens
-- Files containing each term and its total count.
SELECT term, count(DISTINCT file_name) AS files, count(*) AS n FROM corpus_tokens GROUP BY term

-- uses: corpus_tokens
-- Term counts per source file.
SELECT file_name, term, count(*) AS n FROM corpus_tokens GROUP BY file_name, term

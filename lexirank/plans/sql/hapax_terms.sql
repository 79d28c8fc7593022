-- uses: corpus_tokens
-- Terms occurring once, with the line and file of the occurrence.
SELECT term, min(line_id) AS line_id, min(file_name) AS file_name
FROM corpus_tokens GROUP BY term HAVING count(*) = 1

-- uses: corpus_tokens
-- Every token occurrence.
SELECT line_id, CAST(piece AS INTEGER) AS piece, CAST(position AS INTEGER) AS position, term
FROM corpus_tokens

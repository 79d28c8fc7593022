-- uses: corpus_tokens, corpus_pairs
-- Every adjacent pair occurrence.
SELECT line_id, CAST(piece AS INTEGER) AS piece, CAST(position AS INTEGER) AS position, pair
FROM corpus_pairs

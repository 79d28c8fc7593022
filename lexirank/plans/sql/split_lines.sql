-- uses: corpus_tokens
-- Physical lines of every distinct corpus row.
SELECT line_id, CAST(piece AS INTEGER) AS piece, file_name, batch_id, text FROM pieces

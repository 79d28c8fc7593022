-- uses: corpus_tokens, corpus_pairs
-- One-row volume summary of the corpus.
SELECT (SELECT count(*) FROM corpus_lines) AS rows_in,
       (SELECT count(DISTINCT line_id) FROM corpus_lines) AS lines,
       (SELECT count(DISTINCT line_id) FROM corpus_lines WHERE value IS NULL) AS null_lines,
       (SELECT count(*) FROM pieces) AS pieces,
       (SELECT count(*) FROM corpus_tokens) AS tokens,
       (SELECT count(*) FROM corpus_tokens WHERE term = '') AS empty_tokens,
       (SELECT count(DISTINCT term) FROM corpus_tokens) AS terms,
       (SELECT count(*) FROM corpus_pairs) AS pairs,
       (SELECT count(DISTINCT file_name) FROM corpus_lines) AS files

-- uses: corpus_tokens, dictionary_terms
-- Corpus tokens whose term is in the dictionary.
SELECT line_id, CAST(piece AS INTEGER) AS piece, CAST(position AS INTEGER) AS position, term
FROM corpus_tokens WHERE term IN (SELECT term FROM dictionary_terms)

-- Adjacent pairs of the corpus tokens (DuckDB dialect): the two untrimmed
-- fields joined by one space, then trimmed.
corpus_pairs AS (
  SELECT a.line_id, a.file_name, a.batch_id, a.piece, a.position,
         a.term AS first, b.term AS second,
         regexp_replace(a.raw || ' ' || b.raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pair
  FROM corpus_tokens a
  JOIN corpus_tokens b
    ON a.line_id = b.line_id AND a.piece = b.piece AND b.position = a.position + 1
)

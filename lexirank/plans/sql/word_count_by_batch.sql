-- uses: corpus_tokens
-- Term counts per delivery batch.
SELECT batch_id, term, count(*) AS n FROM corpus_tokens GROUP BY batch_id, term

-- uses: corpus_tokens
-- Running totals after all batches: count and first/last batch per term.
SELECT term, count(*) AS n, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM corpus_tokens GROUP BY term

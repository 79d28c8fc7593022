-- uses: corpus_tokens
-- Term counts per UTC day of writing.
, day_tokens AS (
  SELECT t.term, date_trunc('day', l.written_at AT TIME ZONE 'UTC') AS window_start
  FROM corpus_tokens t
  JOIN (SELECT line_id, any_value(written_at) AS written_at FROM corpus_lines GROUP BY line_id) l
    USING (line_id)
)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, term, count(*) AS n
FROM day_tokens GROUP BY window_start, term

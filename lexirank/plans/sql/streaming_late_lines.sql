-- Lines behind a 24-hour watermark when batches are read in order.
WITH lines AS (
  SELECT line_id, any_value(batch_id) AS batch_id, any_value(written_at) AS written_at
  FROM corpus_lines GROUP BY line_id
),
marks AS (
  SELECT batch_id,
         max(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 24 HOURS AS watermark
  FROM (SELECT batch_id, max(written_at) AS batch_max FROM lines GROUP BY batch_id)
)
SELECT l.line_id, l.batch_id, l.written_at, m.watermark
FROM lines l JOIN marks m USING (batch_id)
WHERE l.written_at < m.watermark

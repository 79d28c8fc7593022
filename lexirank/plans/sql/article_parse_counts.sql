-- uses: parsed_articles
-- Dump lines per parse outcome.
SELECT CASE WHEN n >= 4 AND id IS NOT NULL THEN 'parsed'
            WHEN value IS NULL OR n < 2 THEN 'skipped'
            ELSE 'malformed' END AS outcome,
       count(*) AS lines
FROM classified_articles GROUP BY 1

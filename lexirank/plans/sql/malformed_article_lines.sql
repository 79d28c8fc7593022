-- uses: parsed_articles
-- Quarantined dump lines with their reason.
SELECT line_id, dump_file, value,
       CASE WHEN value IS NULL OR n < 2 THEN 'under_2_fields'
            WHEN n < 4 THEN 'under_4_fields' ELSE 'bad_id' END AS reason
FROM classified_articles WHERE NOT (n >= 4 AND id IS NOT NULL)

-- uses: parsed_articles
-- Parsed dump lines.
SELECT line_id, dump_file, id, title, modified, xml FROM parsed_articles

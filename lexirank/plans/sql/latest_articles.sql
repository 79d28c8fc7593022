-- uses: parsed_articles, current_articles
-- One current row per article id.
SELECT id, title, modified, xml, line_id, dump_file FROM current_articles

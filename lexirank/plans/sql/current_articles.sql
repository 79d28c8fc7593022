-- One current row per article id: latest modified (NULL loses), then the
-- greatest line_id.
current_articles AS (
  SELECT id, title, modified, xml, line_id, dump_file FROM parsed_articles
  QUALIFY row_number() OVER (PARTITION BY id
                             ORDER BY modified IS NOT NULL DESC, modified DESC, line_id DESC) = 1
)

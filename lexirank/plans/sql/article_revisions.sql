-- uses: parsed_articles
-- Revision history per article id.
SELECT id, count(*) AS lines, count(DISTINCT modified) AS versions,
       min(modified) AS first_modified, max(modified) AS last_modified,
       list_sort(list_distinct(list(title))) AS titles
FROM parsed_articles GROUP BY id

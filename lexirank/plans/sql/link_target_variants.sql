-- uses: parsed_articles, current_articles, article_links, closed_graph
-- Targets that reach an article only after folding.
SELECT l.dst, v.vertex, v.title, count(DISTINCT l.src) AS linking_titles
FROM article_links l JOIN closed_vertices v ON v.vertex = replace(lower(l.dst), ' ', '')
WHERE l.dst NOT IN (SELECT title FROM current_articles)
GROUP BY l.dst, v.vertex, v.title

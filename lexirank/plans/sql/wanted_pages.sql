-- uses: parsed_articles, current_articles, article_links, closed_graph
-- Targets whose key is no vertex, with the number of linking titles.
SELECT dst, count(DISTINCT src) AS linking_titles FROM article_links
WHERE replace(lower(dst), ' ', '') NOT IN (SELECT vertex FROM closed_vertices)
GROUP BY dst

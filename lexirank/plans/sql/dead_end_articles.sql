-- uses: parsed_articles, current_articles, article_links, closed_graph
-- Vertices without closed out-edges.
SELECT v.vertex, v.title, (SELECT count(*) FROM closed_edges e WHERE e.dst = v.vertex) AS in_edges
FROM closed_vertices v
WHERE NOT EXISTS (SELECT 1 FROM closed_edges e WHERE e.src = v.vertex)

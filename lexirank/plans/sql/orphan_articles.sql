-- uses: parsed_articles, current_articles, article_links, closed_graph
-- Vertices no other vertex links to.
SELECT v.vertex, v.title, (SELECT count(*) FROM closed_edges e WHERE e.src = v.vertex) AS out_edges
FROM closed_vertices v
WHERE NOT EXISTS (SELECT 1 FROM closed_edges e WHERE e.dst = v.vertex AND e.src <> v.vertex)

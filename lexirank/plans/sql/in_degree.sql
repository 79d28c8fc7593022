-- uses: parsed_articles, current_articles, article_links, closed_graph
-- In-link counts of every vertex.
SELECT v.vertex, v.title, count(e.dst) AS in_edges, count(DISTINCT e.src) AS in_sources
FROM closed_vertices v LEFT JOIN closed_edges e ON e.dst = v.vertex
GROUP BY v.vertex, v.title

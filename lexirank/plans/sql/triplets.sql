-- uses: parsed_articles, current_articles, article_links, closed_graph
-- Closed edges with both display titles.
SELECT e.id, e.ordinal, s.title AS src_title, d.title AS dst_title
FROM closed_edges e JOIN closed_vertices s ON s.vertex = e.src JOIN closed_vertices d ON d.vertex = e.dst

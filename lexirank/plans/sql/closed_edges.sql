-- uses: parsed_articles, current_articles, article_links, closed_graph
-- Edges of the closed graph.
SELECT id, ordinal, src, dst FROM closed_edges

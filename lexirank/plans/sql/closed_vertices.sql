-- uses: parsed_articles, current_articles, article_links, closed_graph
-- Vertices of the closed graph.
SELECT vertex, title FROM closed_vertices

-- uses: parsed_articles, current_articles, article_links, closed_graph, closed_ranks
-- Closed ranks of pages whose display title is a listed name.
SELECT title, rank FROM closed_ranks WHERE title IN (SELECT value FROM name_lines)

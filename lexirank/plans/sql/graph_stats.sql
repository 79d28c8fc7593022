-- uses: parsed_articles, current_articles, article_links, closed_graph
-- One row of graph counts.
SELECT (SELECT count(*) FROM current_articles) AS articles,
       (SELECT count(DISTINCT src) FROM article_links) AS linking_titles,
       (SELECT count(*) FROM current_articles) AS raw_vertices,
       (SELECT count(*) FROM article_links) AS raw_edges,
       (SELECT count(*) FROM closed_vertices) AS vertices,
       (SELECT count(*) FROM closed_edges) AS edges,
       (SELECT count(*) FROM closed_edges) AS triplets

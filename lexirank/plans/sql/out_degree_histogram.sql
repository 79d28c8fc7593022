-- uses: parsed_articles, current_articles, article_links, closed_graph
-- Vertices per out-degree, zero included.
SELECT out_degree, count(*) AS vertices FROM (
  SELECT v.vertex, count(e.src) AS out_degree
  FROM closed_vertices v LEFT JOIN closed_edges e ON e.src = v.vertex GROUP BY v.vertex)
GROUP BY out_degree

-- Vertices (title keys with the smallest title) and edges of the closed graph.
closed_vertices AS (
  SELECT replace(lower(title), ' ', '') AS vertex, min(title) AS title
  FROM current_articles WHERE title <> '' GROUP BY 1
),
closed_edges AS (
  SELECT id, ordinal, replace(lower(src), ' ', '') AS src, replace(lower(dst), ' ', '') AS dst
  FROM article_links
  WHERE src <> '' AND replace(lower(dst), ' ', '') IN (SELECT vertex FROM closed_vertices)
)

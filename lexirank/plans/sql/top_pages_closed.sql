-- uses: parsed_articles, current_articles, article_links, closed_graph, closed_ranks
-- The 100 best pages by closed rank (12 significant digits, then title).
SELECT title, rank FROM closed_ranks
ORDER BY round(rank, 11 - CAST(floor(log10(rank)) AS INTEGER)) DESC, title
LIMIT 100

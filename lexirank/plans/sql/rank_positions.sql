-- uses: parsed_articles, current_articles, article_links, closed_graph, closed_ranks
-- Every vertex with its position in the closed ranking.
SELECT row_number() OVER (ORDER BY round(rank, 11 - CAST(floor(log10(rank)) AS INTEGER)) DESC, title)
         AS position, title, rank
FROM closed_ranks

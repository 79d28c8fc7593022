-- uses: parsed_articles, current_articles, article_links, closed_graph, closed_ranks, open_ranks
-- Open and closed ranks side by side per exact title.
SELECT coalesce(o.title, c.title) AS title, o.rank AS open_rank, c.rank AS closed_rank
FROM open_ranks o FULL OUTER JOIN closed_ranks c ON o.title = c.title

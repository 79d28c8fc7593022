-- uses: parsed_articles, current_articles, article_links
-- Sorted distinct targets and out-degree per linking title.
SELECT src, list_sort(list(dst)) AS targets, count(*) AS out_degree
FROM (SELECT DISTINCT src, dst FROM article_links) GROUP BY src

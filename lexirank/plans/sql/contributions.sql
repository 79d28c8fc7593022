-- uses: parsed_articles, current_articles, article_links
-- First-round shares along distinct links.
SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS share
FROM (SELECT DISTINCT src, dst FROM article_links)

-- uses: parsed_articles, current_articles, article_links
-- Ranks after one round of open PageRank.
SELECT dst AS title, 0.15 + 0.85 * sum(share) AS rank FROM (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS share
  FROM (SELECT DISTINCT src, dst FROM article_links))
GROUP BY dst

-- uses: parsed_articles, current_articles, article_links
-- Distinct exact (src, dst) pairs.
SELECT DISTINCT src, dst FROM article_links

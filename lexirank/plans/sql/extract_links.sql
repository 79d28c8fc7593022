-- uses: parsed_articles, current_articles, article_links
-- Every link target of the current articles.
SELECT id, src, ordinal, dst FROM article_links

-- uses: parsed_articles, current_articles, article_links, closed_graph
-- How each distinct name matches the articles.
SELECT value AS name, count(*) AS lines,
       CASE WHEN value IN (SELECT title FROM closed_vertices) THEN 'exact'
            WHEN replace(lower(value), ' ', '') IN (SELECT vertex FROM closed_vertices) THEN 'variant'
            ELSE 'missing' END AS status
FROM name_lines GROUP BY value

-- uses: parsed_articles, current_articles
-- Keys shared by at least two distinct non-empty titles.
SELECT replace(lower(title), ' ', '') AS title_key, list_sort(list(DISTINCT title)) AS titles,
       count(DISTINCT id) AS articles
FROM current_articles WHERE title <> '' GROUP BY 1 HAVING count(DISTINCT title) >= 2

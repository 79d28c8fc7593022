-- Every link of the current articles.
article_links AS (
  SELECT id, title AS src, CAST(ordinal AS INTEGER) AS ordinal,
         replace(replace(m, '<target>', ''), '</target>', '') AS dst
  FROM (SELECT id, title,
               generate_subscripts(regexp_extract_all(xml, '<target>.+?</target>'), 1) AS ordinal,
               unnest(regexp_extract_all(xml, '<target>.+?</target>')) AS m
        FROM current_articles)
)

-- uses: parsed_articles, current_articles, article_links, closed_graph
-- For every link text, the existing articles it leads to.
SELECT phrase, vertex, title, links, links / sum(links) OVER (PARTITION BY phrase) AS share
FROM (SELECT l.phrase, v.vertex, v.title, count(*) AS links
      FROM (SELECT unnest(regexp_extract_all(xml, '<target>([^<]*)</target><part>([^<]*)</part>', 1)) AS target,
                   unnest(regexp_extract_all(xml, '<target>([^<]*)</target><part>([^<]*)</part>', 2)) AS phrase
            FROM current_articles) l
      JOIN closed_vertices v ON v.vertex = replace(lower(l.target), ' ', '')
      GROUP BY ALL)

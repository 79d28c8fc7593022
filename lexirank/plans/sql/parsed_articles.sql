-- Dump lines classified by the parser (DuckDB dialect): fields are cut at
-- TAB after dropping trailing empty fields; field text loses U+0000..U+0020
-- at both ends.
WITH article_cut AS (
  SELECT line_id, dump_file, value, rtrim(value, chr(9)) AS kept FROM article_lines
),
article_fields AS (
  SELECT line_id, dump_file, value,
         CASE WHEN kept = '' THEN (CASE WHEN value = '' THEN 1 ELSE 0 END)
              ELSE length(kept) - length(replace(kept, chr(9), '')) + 1 END AS n,
         string_split(kept, chr(9)) AS f
  FROM article_cut
),
article_trimmed AS (
  SELECT line_id, dump_file, value, n,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_text,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS time_text,
         regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS xml
  FROM article_fields
),
classified_articles AS (
  SELECT line_id, dump_file, value, title, xml,
         CASE WHEN regexp_full_match(id_text, '-?[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS modified,
         n
  FROM article_trimmed
),
parsed_articles AS (
  SELECT line_id, dump_file, id, title, modified, xml FROM classified_articles
  WHERE n >= 4 AND id IS NOT NULL
)

-- Token occurrences of the corpus, each line_id once (DuckDB dialect).
-- Pieces: cut at CRLF, CR or LF after removing one final terminator.
-- Tokens: split at single spaces, trailing empty fields dropped, then
-- U+0000..U+0020 stripped from both ends of each field.
WITH lines AS (
  SELECT line_id, any_value(value) AS value, any_value(file_name) AS file_name,
         any_value(batch_id) AS batch_id
  FROM corpus_lines GROUP BY line_id
),
pieces AS (
  SELECT line_id, file_name, batch_id, p.piece, p.text
  FROM lines,
       LATERAL (SELECT generate_subscripts(arr, 1) AS piece, unnest(arr) AS text
                FROM (SELECT regexp_split_to_array(
                               regexp_replace(value, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS arr)) p
  WHERE value IS NOT NULL
),
fields AS (
  SELECT line_id, file_name, batch_id, piece,
         CASE WHEN text = '' THEN ['']
              WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END AS arr
  FROM pieces
),
corpus_tokens AS (
  SELECT line_id, file_name, batch_id, piece, f.position, f.raw,
         regexp_replace(f.raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term
  FROM fields,
       LATERAL (SELECT generate_subscripts(arr, 1) AS position, unnest(arr) AS raw) f
)

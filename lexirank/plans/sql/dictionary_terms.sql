-- Tokens of the dictionary side file, tokenized like the corpus.
dictionary_pieces AS (
  SELECT line_no, unnest(regexp_split_to_array(
           regexp_replace(value, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS text
  FROM dictionary_lines
),
dictionary_tokens AS (
  SELECT regexp_replace(unnest(
           CASE WHEN text = '' THEN ['']
                WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END),
         '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term
  FROM dictionary_pieces
),
dictionary_terms AS (
  SELECT term, count(*) AS occurrences FROM dictionary_tokens GROUP BY term
)

-- uses: dictionary_terms
-- Distinct dictionary terms with their occurrences in the side file.
SELECT term, occurrences FROM dictionary_terms

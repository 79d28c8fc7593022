-- uses: corpus_tokens
-- The ten words of each file with the highest count x ln(files / files with the word).
SELECT file_name, CAST(position AS INTEGER) AS position, term, n, score
FROM (SELECT *, row_number() OVER (PARTITION BY file_name
                                   ORDER BY CAST(printf('%.5e', score) AS DOUBLE) DESC, term) AS position
      FROM (SELECT c.file_name, c.term, c.n, c.n * ln(f.files / s.files) AS score
            FROM (SELECT file_name, term, count(*) AS n FROM corpus_tokens WHERE term <> '' GROUP BY file_name, term) c
            JOIN (SELECT term, count(DISTINCT file_name) AS files FROM corpus_tokens GROUP BY term) s ON c.term = s.term
            CROSS JOIN (SELECT count(DISTINCT file_name) AS files FROM corpus_lines) f
            WHERE s.files < f.files))
WHERE position <= 10

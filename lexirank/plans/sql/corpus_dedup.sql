-- One row per distinct line_id.
SELECT DISTINCT ON (line_id) line_id, file_name, line_no, batch_id, written_at, value FROM corpus_lines

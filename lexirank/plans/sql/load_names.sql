-- The name list, one whole line per name.
SELECT line_id, value AS name FROM name_lines

-- uses: corpus_tokens
-- The 100 words that the last seven days use most beyond what the time before suggests.
SELECT CAST(row_number() OVER (ORDER BY CAST(printf('%.5e', score) AS DOUBLE) DESC, term) AS INTEGER) AS position,
       term, recent, earlier, score
FROM (SELECT term, recent, earlier,
             2 * list_sum([CASE WHEN c.o = 0 THEN 0 ELSE c.o * ln(c.o / (c.r * c.k / total)) END FOR c IN [
               {'o': a, 'r': a + b, 'k': now}, {'o': b, 'r': a + b, 'k': total - now},
               {'o': now - a, 'r': total - a - b, 'k': now},
               {'o': total - now - b, 'r': total - a - b, 'k': total - now}]]) AS score
      FROM (SELECT *, recent::DOUBLE AS a, earlier::DOUBLE AS b, sum(recent) OVER ()::DOUBLE AS now,
                   sum(recent + earlier) OVER ()::DOUBLE AS total
            FROM (SELECT term, count(*) FILTER (fresh) AS recent, count(*) FILTER (NOT fresh) AS earlier
                  FROM (SELECT t.term, coalesce(l.written_at > m.latest - INTERVAL 168 HOUR, false) AS fresh
                        FROM corpus_tokens t
                        JOIN (SELECT line_id, any_value(written_at) AS written_at FROM corpus_lines GROUP BY line_id) l
                          ON l.line_id = t.line_id
                        CROSS JOIN (SELECT max(written_at) AS latest FROM corpus_lines) m
                        WHERE t.term <> '')
                  GROUP BY term))
      WHERE a * total > (a + b) * now)
QUALIFY position <= 100

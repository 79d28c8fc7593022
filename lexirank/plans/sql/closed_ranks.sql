-- Closed PageRank over five unrolled rounds, rescaled to the vertex count.
closed_weights AS (
  SELECT src, dst, count(*)::DOUBLE / any_value(deg) AS w
  FROM (SELECT src, dst, count(*) OVER (PARTITION BY src) AS deg FROM closed_edges)
  GROUP BY src, dst
),
c0 AS (SELECT vertex, 1.0::DOUBLE AS rank FROM closed_vertices),
c1 AS (SELECT v.vertex, 0.15 + 0.85 * coalesce(s.t, 0.0) AS rank FROM closed_vertices v LEFT JOIN
       (SELECT dst, sum(rank * w) AS t FROM closed_weights JOIN c0 ON src = vertex GROUP BY dst) s ON s.dst = v.vertex),
c2 AS (SELECT v.vertex, 0.15 + 0.85 * coalesce(s.t, 0.0) AS rank FROM closed_vertices v LEFT JOIN
       (SELECT dst, sum(rank * w) AS t FROM closed_weights JOIN c1 ON src = vertex GROUP BY dst) s ON s.dst = v.vertex),
c3 AS (SELECT v.vertex, 0.15 + 0.85 * coalesce(s.t, 0.0) AS rank FROM closed_vertices v LEFT JOIN
       (SELECT dst, sum(rank * w) AS t FROM closed_weights JOIN c2 ON src = vertex GROUP BY dst) s ON s.dst = v.vertex),
c4 AS (SELECT v.vertex, 0.15 + 0.85 * coalesce(s.t, 0.0) AS rank FROM closed_vertices v LEFT JOIN
       (SELECT dst, sum(rank * w) AS t FROM closed_weights JOIN c3 ON src = vertex GROUP BY dst) s ON s.dst = v.vertex),
c5 AS (SELECT v.vertex, 0.15 + 0.85 * coalesce(s.t, 0.0) AS rank FROM closed_vertices v LEFT JOIN
       (SELECT dst, sum(rank * w) AS t FROM closed_weights JOIN c4 ON src = vertex GROUP BY dst) s ON s.dst = v.vertex),
closed_ranks AS (
  SELECT c5.vertex, v.title, c5.rank * ((SELECT count(*) FROM c5) / (SELECT sum(rank) FROM c5)) AS rank
  FROM c5 JOIN closed_vertices v USING (vertex)
)

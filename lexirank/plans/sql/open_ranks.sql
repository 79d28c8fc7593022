-- Open PageRank over five unrolled rounds.
open_links AS (SELECT DISTINCT src, dst FROM article_links),
open_edges AS (
  SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM open_links
),
r0 AS (SELECT DISTINCT src AS title, 1.0::DOUBLE AS rank FROM open_links),
r1 AS (SELECT dst AS title, 0.15 + 0.85 * sum(rank * w) AS rank FROM open_edges JOIN r0 ON src = title GROUP BY dst),
r2 AS (SELECT dst AS title, 0.15 + 0.85 * sum(rank * w) AS rank FROM open_edges JOIN r1 ON src = title GROUP BY dst),
r3 AS (SELECT dst AS title, 0.15 + 0.85 * sum(rank * w) AS rank FROM open_edges JOIN r2 ON src = title GROUP BY dst),
r4 AS (SELECT dst AS title, 0.15 + 0.85 * sum(rank * w) AS rank FROM open_edges JOIN r3 ON src = title GROUP BY dst),
r5 AS (SELECT dst AS title, 0.15 + 0.85 * sum(rank * w) AS rank FROM open_edges JOIN r4 ON src = title GROUP BY dst),
open_ranks AS (SELECT title, rank FROM r5)

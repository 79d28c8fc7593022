"""Link-graph construction from current articles.

Two graphs are built from the same links:

* the **open** graph keeps link targets as exact strings; any target can be a
  page, whether or not an article has that title;
* the **closed** graph folds titles to keys (lower case, spaces removed) and
  keeps only links whose both ends are existing articles, parallel edges and
  self-loops included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.functions.titles import title_hash32, title_key

# A link: '<target>', one or more non-terminator characters (lazy), '</target>'.
LINK_PATTERN = "<target>.+?</target>"


# A link target with the text that a reader sees; neither holds a tag.
LABELLED_LINK = "<target>([^<]*)</target><part>([^<]*)</part>"


def link_matches(articles: DataFrame, *others: Column | str) -> DataFrame:
    """``id, title, matches``: each article with its raw link matches, and ``others``.

    This compact table (no XML body) is what graph jobs persist: vertices
    come from its titles and edges from its matches.
    """
    return articles.select(
        "id", "title", F.regexp_extract_all(F.col("xml"), F.lit(LINK_PATTERN), 0).alias("matches"), *others)


def link_target(match: Column) -> Column:
    """The target of a raw link match: its text without target tags."""
    return F.replace(F.replace(match, F.lit("<target>"), F.lit("")), F.lit("</target>"), F.lit(""))


def explode_links(matches: DataFrame) -> DataFrame:
    """One row per link of a :func:`link_matches` table: ``id, src, ordinal, dst``."""
    return (
        matches.select("id", F.col("title").alias("src"),
                       F.posexplode("matches").alias("pos", "m"))
        .select("id", "src", (F.col("pos") + 1).cast("int").alias("ordinal"),
                link_target(F.col("m")).alias("dst"))
    )


def extract_links(articles: DataFrame) -> DataFrame:
    """One row per link: ``id, src, ordinal, dst``.

    Targets keep their exact text: every opening and closing target tag is
    removed from the match, nothing is trimmed, unescaped or folded.
    """
    return explode_links(link_matches(articles))


def distinct_links(links: DataFrame) -> DataFrame:
    """Distinct exact ``(src, dst)`` pairs: the open graph's edges."""
    return links.select("src", "dst").distinct()


def adjacency(dlinks: DataFrame) -> DataFrame:
    """Per linking title: sorted distinct targets and out-degree."""
    return dlinks.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("targets"),
        F.count(F.lit(1)).alias("out_degree"),
    )


def article_title_keys(articles: DataFrame) -> DataFrame:
    """``id, title, title_key, title_hash`` of every current article."""
    return articles.select(
        "id", "title", title_key("title").alias("title_key"),
        title_hash32(title_key("title")).alias("title_hash"))


def closed_vertices(articles: DataFrame, identity: str = "key") -> DataFrame:
    """One vertex per title key (or 32-bit hash): ``vertex, title``.

    The display title is the smallest title in byte order among the articles
    sharing the identity; empty titles give no vertex.
    """
    ident = _identity(F.col("title"), identity)
    return (articles.where(F.col("title") != "")
            .groupBy(ident.alias("vertex")).agg(F.min("title").alias("title")))


def _identity(title, identity: str):
    if identity == "key":
        return title_key(title)
    if identity == "hash32":
        return title_hash32(title_key(title))
    raise ValueError(f"unknown page identity {identity!r}")


def closed_edge_rows(links: DataFrame, vertices: DataFrame, identity: str = "key") -> DataFrame:
    """Links between existing articles: ``id, ordinal, src, dst`` vertex ids.

    Every linking title is an article title, so the source end only needs a
    non-empty title; the target end is semi-joined to the vertex table.
    """
    mapped = (links.where(F.col("src") != "")
              .select("id", "ordinal", _identity(F.col("src"), identity).alias("src"),
                      _identity(F.col("dst"), identity).alias("dst")))
    return mapped.join(vertices.select(F.col("vertex").alias("dst")), "dst", "left_semi") \
        .select("id", "ordinal", "src", "dst")


def triplets(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Each closed edge with both display titles: ``id, ordinal, src_title, dst_title``."""
    src = vertices.select(F.col("vertex").alias("src"), F.col("title").alias("src_title"))
    dst = vertices.select(F.col("vertex").alias("dst"), F.col("title").alias("dst_title"))
    return edges.join(src, "src").join(dst, "dst").select("id", "ordinal", "src_title", "dst_title")


def in_degree(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``vertex, title, in_edges, in_sources`` for every vertex, zeros included.

    Counting distinct sources goes through (dst, src) pairs first, so a hub
    target is pre-aggregated on the map side instead of landing whole in one
    task.
    """
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("k"))
    per_dst = pairs.groupBy(F.col("dst").alias("vertex")).agg(
        F.sum("k").alias("in_edges"), F.count(F.lit(1)).alias("in_sources"))
    zero = F.lit(0).cast("bigint")
    return (vertices.join(per_dst, "vertex", "left")
            .select("vertex", "title", F.coalesce("in_edges", zero).alias("in_edges"),
                    F.coalesce("in_sources", zero).alias("in_sources")))


def out_degrees(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``vertex, title, out_edges`` for every vertex, zeros included."""
    per_src = edges.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("out_edges"))
    return (vertices.join(per_src, "vertex", "left")
            .select("vertex", "title", F.coalesce("out_edges", F.lit(0).cast("bigint")).alias("out_edges")))


def anchor_meanings(articles: DataFrame, vertices: DataFrame) -> DataFrame:
    """Where link texts lead: ``phrase, vertex, title, links, share``.

    ``share`` is the part of a phrase's links to existing articles that go to this one.
    Links are counted where they are read; a frequent phrase reaches the shuffle
    once for each task and target.
    """
    parts = F.arrays_zip(*[F.regexp_extract_all("xml", F.lit(LABELLED_LINK), group).alias(name)
                           for group, name in ((1, "target"), (2, "phrase"))])
    links = (articles.select(F.explode(parts).alias("link")).groupBy("link.phrase", title_key("link.target").alias("vertex"))
             .agg(F.count(F.lit(1)).alias("links")).join(vertices, "vertex"))
    totals = links.groupBy("phrase").agg(F.sum("links").alias("all_links"))
    return (links.join(totals, "phrase")
            .select("phrase", "vertex", "title", "links", (F.col("links") / F.col("all_links")).alias("share")))

"""Entity names from stored HTML listing pages.

A listing page shows each entity as a 16-pixel PNG icon whose ``alt`` text
is the name.  Extraction is regular-expression based and runs inside Spark
SQL: comments and script/style contents are blanked first, then every
``<img>`` start tag is cut into attributes.  Tag and attribute names are
case-insensitive; values may be double-quoted, single-quoted or unquoted.
Only the five basic character references are decoded (``&amp; &lt; &gt;
&quot; &#39;``); this is an approximation of a full HTML parser that covers
the markup of listing pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.functions.text import trim_controls

# Comments, script and style elements (an unclosed one runs to the end).
HIDDEN_PATTERN = (r"(?is)<!--.*?(?:-->|\z)"
                  r"|<script\b[^>]*>.*?(?:</script\s*>|\z)"
                  r"|<style\b[^>]*>.*?(?:</style\s*>|\z)")
# An img start tag; quoted values may contain '>'.  The quantifiers are possessive, so
# that a very long tag needs no stack.
IMG_PATTERN = r"""(?i)<img(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# One attribute: a name and an optional quoted or unquoted value.
ATTR_PATTERN = r"""[^\s"'<>/=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))?"""
ICON_SUFFIX = ".png"
ICON_WIDTH = "16"


def _decode(c: Column) -> Column:
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'")):
        c = F.replace(c, F.lit(entity), F.lit(char))
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


def _attributes(tag: Column) -> Column:
    """Array of ``struct(name, value)`` of a start tag, names lower-cased."""
    body = F.regexp_replace(tag, r"(?is)^<img|>\z", "")
    raw = F.regexp_extract_all(body, F.lit(ATTR_PATTERN), 0)

    def one(a: Column) -> Column:
        name = F.lower(F.regexp_extract(a, r"^([^\s=]+)", 1))
        value = F.regexp_extract(a, r"(?s)^[^=]*=\s*(.*)$", 1)
        quoted = value.rlike(r"""(?s)^(".*"|'.*')\z""")
        stripped = F.when(quoted, F.regexp_replace(value, r"""(?s)^["'](.*)["']\z""", "$1")).otherwise(value)
        return F.struct(name.alias("name"), stripped.alias("value"))

    return F.transform(raw, one)


def _attribute(attrs: Column, name: str) -> Column:
    """Value of the first attribute called ``name``; NULL when absent."""
    return F.try_element_at(F.filter(attrs, lambda a: a["name"] == name), F.lit(1))["value"]


def scannable(pages: DataFrame) -> Column:
    """Pages that can be scanned: status 200 with a body."""
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def listing_names(pages: DataFrame) -> DataFrame:
    """``page_id, ordinal, name`` of every kept icon, in document order."""
    visible = F.regexp_replace(F.col("html"), HIDDEN_PATTERN, " ")
    tags = F.regexp_extract_all(visible, F.lit(IMG_PATTERN), 0)
    icons = F.transform(tags, lambda t: _attributes(t))
    kept = F.filter(
        icons,
        lambda a: F.lower(F.coalesce(_attribute(a, "src"), F.lit(""))).endswith(ICON_SUFFIX)
        & (F.coalesce(_attribute(a, "width"), F.lit("")) == ICON_WIDTH),
    )
    names = F.transform(kept, lambda a: trim_controls(_decode(F.coalesce(_attribute(a, "alt"), F.lit("")))))
    return (pages.where(scannable(pages))
            .select("page_id", F.posexplode(names).alias("pos", "name"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "name"))


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Pages that cannot be scanned: ``page_id, url, http_status, has_body``."""
    return (pages.where(~scannable(pages))
            .select("page_id", "url", "http_status", F.col("html").isNotNull().alias("has_body")))

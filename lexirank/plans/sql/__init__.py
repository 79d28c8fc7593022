"""Expected-result SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file is a statement over the input tables registered as
views under their own names.  A first line ``-- uses: a, b`` names shared
common-table-expression files (``a.sql`` ...) that are prepended as one
``WITH`` clause.  Tests run these statements in DuckDB and compare the rows
with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have an expected-result statement."""
    shared = {"corpus_tokens", "corpus_pairs", "dictionary_terms", "parsed_articles",
              "current_articles", "article_links", "closed_graph", "closed_ranks", "open_ranks"}
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in shared)


def statement(name: str) -> str:
    """The full statement for ``name`` with its shared CTEs resolved.

    A file whose first line is ``-- same as: other`` states that the query
    returns exactly the rows of ``other`` (a maintained result and its batch
    counterpart).
    """
    body = _read(name)
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- same as:"):
        return statement(first[len("-- same as:"):].strip())
    uses: list[str] = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    if not uses:
        return body
    ctes = []
    for use in uses:
        lines = [line for line in _read(use).splitlines() if not line.startswith("--")]
        text = "\n".join(lines).strip()
        # Shared files are written as "WITH a AS (...), b AS (...)"; drop WITH.
        if text.upper().startswith("WITH"):
            text = text[4:].strip()
        ctes.append(text.rstrip(","))
    return "WITH " + ",\n".join(ctes) + "\n" + body

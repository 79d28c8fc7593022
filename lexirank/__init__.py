"""lexirank: text counting and link ranking on Spark DataFrames.

The library counts words, adjacent word pairs and dictionary terms in large
line-oriented corpora, turns tab-separated article dumps into link graphs,
ranks pages with two PageRank variants, and extracts entity names from stored
HTML listing pages.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst plans and distributes the work.

Subpackages:

* ``functions`` -- column expressions (tokenizer rules, title keys, hashes).
* ``sources``   -- readers with explicit schemas, the article-dump parser,
  the HTML name extractor and the text sinks.
* ``operators`` -- relational building blocks (tokens, pairs, counts, graph
  construction, PageRank, sketches).
* ``plans``     -- end-to-end queries over a folder of input tables.
* ``streaming`` -- Structured Streaming versions of the maintained results.
"""

__version__ = "0.1.0"

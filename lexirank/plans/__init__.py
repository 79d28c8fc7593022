"""End-to-end queries over a folder of input tables.

Every public query takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``corpus_lines.parquet``, ``dictionary_lines.parquet``,
``article_lines.parquet``, ``name_lines.parquet`` and
``listing_pages.parquet``, and returns a lazy DataFrame.
"""

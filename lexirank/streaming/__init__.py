"""Structured Streaming jobs that keep results current as input arrives.

Sources are file streams over folders of parquet files with explicit
schemas.  Sinks are changelog tables: every micro-batch writes the rows it
changed into its own ``batch=<id>`` folder, replacing that folder if the
batch is replayed after a failure, so output is exactly-once together with
the query checkpoint.  Readers take, per key, the row of the latest batch.
"""

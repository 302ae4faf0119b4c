"""End-to-end batch jobs.

Each job takes ``(spark, folder)`` where ``folder`` holds the input tables
as ``<name>.parquet``, and returns its result as a DataFrame. Jobs that keep
tables, ledgers or logs write them under a fresh folder inside the
session's shared state root (``spark.checkpoint.dir``) and return what they
read back from storage.
"""

"""Composed jobs and the named queries: each query is a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Queries that must leave outputs behind write them into a fresh run folder
under the session's shared folder (``spark.checkpoint.dir``) and return what
they wrote, read back.
"""

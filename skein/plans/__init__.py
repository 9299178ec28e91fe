"""End-to-end jobs and named queries.

Every named query is a function ``(spark, data_dir) -> DataFrame`` that
reads the raw tables stored as ``<data_dir>/<table>.parquet`` and returns
its result lazily.  Jobs take explicit input, output and table arguments.
"""

"""Job entry points. Each takes a SparkSession and directory paths and returns a DataFrame.

``data_dir`` is a dataset directory as described in :mod:`clickrank.sources.dataset`. Jobs that
write output accept a directory for it, defaulting to a new one under ``spark.checkpoint.dir``.
The ``*_sql`` modules hold equivalent DuckDB queries, which the tests compare with the job results.
"""

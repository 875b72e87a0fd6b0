"""Built-in jobs that run on the tables in a data directory.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Common options:

``source``
    Delimited text files, or a line table whose name ends in ``.parquet``, to read instead of the job's default table.
``output``
    A new directory for the job's output. Defaults to a new directory under ``spark.checkpoint.dir``.
``model``
    A name in the ``saved_models`` table, or the absolute path of a directory written by a training job.

The ``*_sql`` modules contain independent DuckDB reference queries that the tests compare job results against.
"""

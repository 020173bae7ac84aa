"""Predefined entry points that run against a directory of Parquet tables.

Each is a function ``(spark, data_dir) -> DataFrame`` that treats ``data_dir`` as read-only.

Jobs that write start from those tables, write to ``out_dir`` and read their result back from
that output. Rerunning with the same ``out_dir`` continues from its state: loads are incremental,
streams resume and exports overwrite the previous export. Without ``out_dir``, a job uses a new
directory under ``spark.checkpoint.dir``.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function holds the DuckDB
equivalent. It is written independently of the Spark code, and the tests compare the two.
"""

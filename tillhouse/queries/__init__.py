"""Entry points for every job and report, each a function of ``(spark, data_dir)``.

``data_dir`` is a warehouse, or a directory with one ``<table>.parquet`` per input table, and is
never modified. Jobs that write use a new warehouse under ``spark.checkpoint.dir`` and return
what they wrote, so these functions can be used for dry runs.

The ``sql`` directory contains equivalent DuckDB SQL for most queries.
"""

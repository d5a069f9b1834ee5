"""Named queries, grouped by subject.

Each query takes a SparkSession and a data directory, reads its tables and returns a DataFrame.
Queries that write also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Most have a ``.sql`` file of the same name alongside them, with an
independent reference implementation for DuckDB.
"""

"""Spark jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write take an output directory and return the result read back from it. By default they write
to a new directory under ``spark.checkpoint.dir``. Most jobs have a companion ``.sql`` file with the
equivalent DuckDB query; see :mod:`sheetmill.plans.equivalent_sql`.
"""

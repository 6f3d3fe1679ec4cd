"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a job use a new scratch directory under ``spark.checkpoint.dir`` that exists for the lifetime of the
application. To persist a job's output, call it through ``lotline.jobs`` or ``lotline.streaming`` with your own output
directory. The ``*_sql`` modules provide equivalent DuckDB queries to verify the results independently.
"""

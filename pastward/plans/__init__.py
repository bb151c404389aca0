"""Predefined queries over the asset dataset. Each takes a Spark session and the folder containing its input tables.

Queries that write output create their tables in a new folder under `spark.checkpoint.dir`. Each module has a
companion `_sql` module with DuckDB reference queries, which define the exact results the tests expect.
"""

"""Predefined queries over a directory of tables, each a function `(spark, data_dir) -> DataFrame`.

Queries are grouped by domain. Those that run a job use a scratch warehouse, so `data_dir` is never
modified. Most queries have an accompanying `.sql` file with the DuckDB equivalent.
"""

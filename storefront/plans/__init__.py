"""Named queries: each is a function of (spark, data_dir) returning a DataFrame.

A query loads the raw tables from ``data_dir`` (``<name>.parquet`` files),
applies the operators with its default parameters and returns the result
without collecting it. Where an independent SQL statement can state the same
result, it sits beside the query as an upper-case ``*_SQL`` constant written
for DuckDB over views named after the tables; tests compare the two.
"""

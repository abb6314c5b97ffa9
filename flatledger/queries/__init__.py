"""Jobs and reports exposed as functions that take a SparkSession and a directory of input tables.

Queries that write data use an isolated lake under `spark.checkpoint.dir` and return the data read
back from it. Each query module has a companion with a `_sql` suffix, which defines the equivalent
DuckDB SQL used as a reference in tests.
"""

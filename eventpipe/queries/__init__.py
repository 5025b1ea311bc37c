"""Named queries for every job and report. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the path to a `Dataset`. Jobs run on copies in a scratch directory, and their output
is read back. Most queries have a matching ``NAME_SQL`` constant with the equivalent DuckDB query,
which expects the tables as views of the same names and timestamps in UTC.
"""

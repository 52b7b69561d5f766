"""Jobs: each function takes (spark, folder) where ``folder`` holds the input tables as
``<name>.parquet`` and returns the job's result as a DataFrame.

Modules also hold, as top-level ``*_SQL`` constants, DuckDB statements that state the same
result over the same tables; the tests compare each job with its statement.
"""

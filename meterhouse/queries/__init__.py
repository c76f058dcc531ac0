"""Entry points for all jobs and analyses: ``query(spark, input_dir)`` returns the result.

Each query reads the input files and runs the upstream stages it needs. Queries that write data
accept a ``lake_dir``; if it is omitted, they create a new lake in the session's shared directory.
"""

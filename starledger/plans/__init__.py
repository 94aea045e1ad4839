"""Named queries: each takes a session and a directory of Parquet tables and returns a DataFrame.

Queries that run a job write to a scratch directory and read the result back from it. To persist a
job's output, call the job directly or use its CLI command.
"""

"""Named queries over a warehouse folder. Each takes ``(spark, warehouse)`` and returns a DataFrame.

A query that wraps a job runs it in a shared scratch folder and returns the job's output. The
``sql`` folder contains independent DuckDB reference implementations of most queries.
"""

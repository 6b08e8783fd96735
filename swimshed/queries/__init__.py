"""Predefined queries over a data directory.

Every public function takes a SparkSession and the directory and returns a DataFrame. Queries that run a job write
its output to scratch space; call the job directly to persist it. The files in sql/ are DuckDB reference
implementations of the same queries, and the tests check that the results match.
"""

"""Predefined queries. Each takes a SparkSession and a directory of input tables, and uses the default settings.

Queries that run a full job write to scratch storage and return the job's output. `sql/` contains independent
plain SQL implementations of the same queries.
"""

"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries run the library's jobs on the tables described in `inputs`. A query that writes output creates
a new lake in the session's shared directory, logs its path, and returns the written data. If a `.sql`
file with the query's name exists, it holds the equivalent plain SQL; see `sql`.
"""

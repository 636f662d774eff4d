"""Queries that run the batch jobs for each lake layer."""

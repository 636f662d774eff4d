"""Queries that keep stored tables up to date across loads."""

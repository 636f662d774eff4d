"""Queries that audit deliveries and raw tables."""

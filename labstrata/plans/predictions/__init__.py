"""Queries that fit and apply models."""

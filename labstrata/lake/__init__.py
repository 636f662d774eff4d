"""Batch jobs that move data through the stage, raw, curated and service layers."""

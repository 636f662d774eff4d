"""Column expressions. All use native Spark functions and never raise on malformed text."""

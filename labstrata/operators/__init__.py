"""Generic, schema-agnostic DataFrame operators with no hospital-specific logic."""

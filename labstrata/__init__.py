"""A layered data lake for hospital lab results, built on PySpark."""

__version__ = "0.1.0"

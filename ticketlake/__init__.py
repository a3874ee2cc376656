"""A Spark lakehouse that builds tables, reports and models from raw speeding ticket files."""

__version__ = "0.1.0"

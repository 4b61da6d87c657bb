"""Sales analytics for a network of wholesale distributors, written as PySpark jobs."""

__version__ = "0.1.0"

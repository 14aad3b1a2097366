"""Customer risk analytics for wallet transactions, on Apache Spark."""

__version__ = "0.1.0"

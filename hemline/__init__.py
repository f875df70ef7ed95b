"""Price, stock and marketplace data jobs for a retailer, on Apache Spark."""

__version__ = "0.1.0"

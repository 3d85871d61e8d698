"""Customer analytics on Spark: from invoice lines to segments, reports and models."""

__version__ = "0.2.0"

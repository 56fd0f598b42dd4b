"""Clean raw sales records, measure data quality and load star schemas with Spark."""

__version__ = "0.1.0"

"""Turn flat, messy tables and CSV files into clean relational tables on Apache Spark."""

__version__ = "0.1.0"

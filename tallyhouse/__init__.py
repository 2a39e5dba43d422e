"""Clean invoice exports, maintain a sales warehouse and build reports with Apache Spark."""

__version__ = "0.1.0"

"""Motor-racing analytics on Apache Spark: ingestion, marts, models and live scoring."""

__version__ = "0.1.0"

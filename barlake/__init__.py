"""A Spark lakehouse for daily market bars: ingest, quality, warehouse, marts and analytics."""

__version__ = "0.1.0"

"""Ingest, reconcile and link messy bank data with PySpark, in batch and streaming jobs."""

__version__ = "0.1.0"

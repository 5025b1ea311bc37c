"""Ingest, archive, clean and analyse pin events with Spark, in batch and streaming modes."""

__version__ = "0.1.0"

"""Earthquake catalogue analytics on Apache Spark: ingest, tables, reports, streams and models."""

__version__ = "0.1.0"

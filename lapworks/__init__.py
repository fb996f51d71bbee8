"""Lap timing analytics on Spark: ingest, cleaning, reports, standings and race analysis."""

__version__ = "0.1.0"

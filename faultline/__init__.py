"""Error-rate monitoring for web access logs, as Spark batch and streaming jobs."""

__version__ = "0.1.0"

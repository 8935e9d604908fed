"""Structured Streaming jobs over the log topic and the alert topic."""

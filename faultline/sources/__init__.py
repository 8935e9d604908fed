"""Data sources and sinks: topics, tables, files and scratch storage."""

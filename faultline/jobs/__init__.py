"""Batch jobs that write files, tables or topics."""

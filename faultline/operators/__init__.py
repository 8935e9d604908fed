"""Reusable operators for parsing, counting, alerting, calibration and processing very large groups."""

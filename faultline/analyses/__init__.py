"""Reports on logs, alerts and thresholds, each implemented as a DataFrame transformation."""

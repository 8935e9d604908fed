"""Models fitted on the logs: predictions, clusters, forecasts and anomaly scores."""

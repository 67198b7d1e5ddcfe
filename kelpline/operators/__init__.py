"""DataFrame to DataFrame operations of the monitoring pipeline."""

"""Data quality monitoring: drift detection for plays and health checks for event feeds."""

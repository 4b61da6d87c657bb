"""Data quality checks on incoming data: rows dropped by cleaning and anomalies in the remaining rows."""

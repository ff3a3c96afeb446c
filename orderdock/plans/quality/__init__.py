"""Data quality tests, column profiling and anomaly detection for rows that pass validation."""

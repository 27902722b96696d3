"""Read-only reports on data quality, drift, model accuracy and patient risk."""

"""Predict 30-day hospital readmission from long-format patient measurements with Spark."""

__version__ = "0.1.0"

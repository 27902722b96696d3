"""Training, selection, persistence, scoring and explanation of readmission models."""

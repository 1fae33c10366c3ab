"""Anomaly detection models that are trained on the daily volume metrics and score every row."""

"""Anomaly detection for public procurement awards."""

"""Spark ML models that estimate values missing from the collected data."""

"""Batch jobs that read landed data and write their results to a store directory. All are safe to rerun."""

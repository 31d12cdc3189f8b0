"""Operators for collecting titles from snapshots of infinite-scroll feeds."""

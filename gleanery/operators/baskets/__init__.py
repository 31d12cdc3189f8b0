"""Minimum-cost daily baskets for each store and diet."""

"""Grocery catalog operators: sitemaps, product payloads, nutrition and categories."""

"""Property listing operators: extraction, zones, valuation, reports and market statistics."""

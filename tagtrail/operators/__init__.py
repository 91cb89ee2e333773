"""Reusable DataFrame operators: lookups, windows, rates, refreshes, attribution."""

"""Models trained on order and browsing data."""

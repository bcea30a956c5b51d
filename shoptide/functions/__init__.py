"""Column expressions for dates and times, JSON parsing, search terms, keys and dashboard labels."""

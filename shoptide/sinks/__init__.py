"""Retry-safe sinks for result tables and message topics."""

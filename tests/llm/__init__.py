"""Tests for the text operators. All sample text is synthetic."""

"""Structured Streaming versions of the current-state, monthly price and scoring jobs."""

"""Structured Streaming jobs: running totals kept in updatable keyed tables."""

"""Structured Streaming jobs that keep tables up to date despite late, duplicate and out-of-order data."""

"""Continuous versions of the order-system jobs, on Structured Streaming."""

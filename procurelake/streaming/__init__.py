"""Structured Streaming jobs over the order and stock feeds."""

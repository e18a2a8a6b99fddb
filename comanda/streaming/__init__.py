"""Structured Streaming jobs: the delivery event streams and the sales file stream."""

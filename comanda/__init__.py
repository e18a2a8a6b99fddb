"""comanda: a Spark-native warehouse for a restaurant chain's sales, stock and delivery feeds.

The package cleans landed CSV lines, merges them idempotently into final tables, keeps a star
schema with stable surrogate keys and a calendar, validates and deduplicates a JSON delivery
stream with Structured Streaming, and serves six reports. Every operator is a function from
DataFrames to a DataFrame that Catalyst plans; only the ``plans`` and ``streaming`` layers write.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]

"""Operators that prepare text for training language models: language, licences, quality, toxicity,
duplicates, mixing, sharding and packing. Nothing else in this library imports them."""

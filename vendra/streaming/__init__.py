"""Structured Streaming jobs over the clickstream and the order change feed."""

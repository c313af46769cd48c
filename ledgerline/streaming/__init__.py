"""Structured Streaming jobs fed by the sale change feed."""

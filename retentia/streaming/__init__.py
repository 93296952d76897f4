"""Structured Streaming forms of the daily counts, the weekly count metrics and the load."""

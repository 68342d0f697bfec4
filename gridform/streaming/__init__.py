"""Structured Streaming jobs over the live lap feed."""

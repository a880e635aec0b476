"""Structured Streaming jobs over incident rows, delivery files and the status log."""

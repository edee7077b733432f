"""Structured Streaming jobs over landed lines and export files."""

"""Structured Streaming jobs over the live register feed and arriving files."""

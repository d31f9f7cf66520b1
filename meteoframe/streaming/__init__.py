"""Structured Streaming jobs over a landing folder of delivered observation files."""

"""Readers of stored tables and raw files, and parsers of the delivered text layouts."""

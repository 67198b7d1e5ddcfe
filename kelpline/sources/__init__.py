"""Readers for monitoring tables, raw files, databases and published datasets."""

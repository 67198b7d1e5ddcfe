"""Structured Streaming jobs that keep staged and aggregated tables up to date."""

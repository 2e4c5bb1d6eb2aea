"""Structured Streaming versions of the summaries, kept current as source rows arrive."""

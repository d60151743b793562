"""Structured Streaming jobs: running counts, keyed upserts and top lists over streamed tables."""

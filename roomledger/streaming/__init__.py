"""Structured Streaming jobs: listing state upserts, running market counts, export arrivals."""

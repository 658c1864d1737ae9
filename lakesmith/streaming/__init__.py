"""Structured Streaming jobs: keyed upserts with late-data protection and a
continuous landing-file router."""

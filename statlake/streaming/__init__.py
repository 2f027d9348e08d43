"""Structured Streaming jobs: continuous landing, current values and quality counts."""

"""Structured Streaming jobs: dropped statement files and topic records."""

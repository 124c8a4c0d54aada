"""Structured Streaming jobs: the star load, the topic relay, windowed counts and dedup."""

"""Structured Streaming jobs: the standing hashtag job and running-count streams."""

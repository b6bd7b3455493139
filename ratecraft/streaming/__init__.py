"""Structured Streaming jobs that monitor the live event feed."""

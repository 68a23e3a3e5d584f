"""Structured Streaming jobs: delayed labels, fan-out, training and scoring."""

"""Structured Streaming jobs: ticket loading from landed answers and the dispute-state changelog."""

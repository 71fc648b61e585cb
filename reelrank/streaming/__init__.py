"""Structured Streaming jobs: the rating event stream, stream recommendations, the recommendation log."""

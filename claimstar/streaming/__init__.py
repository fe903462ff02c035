"""Structured Streaming jobs over the feed of claim versions."""

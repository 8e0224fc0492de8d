"""Structured Streaming jobs: the message processor and the metrics kept from streams."""

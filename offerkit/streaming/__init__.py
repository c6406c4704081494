"""Structured Streaming jobs over listing and card streams."""

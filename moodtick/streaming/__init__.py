"""Structured Streaming jobs over the post and price topics."""

"""Structured Streaming jobs over order deliveries."""

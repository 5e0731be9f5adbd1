"""Structured Streaming jobs over landed current-weather documents."""

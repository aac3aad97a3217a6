"""Structured Streaming jobs that keep demand tables and the forecast store current."""

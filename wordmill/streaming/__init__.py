"""Structured Streaming jobs that keep counts and reports up to date."""

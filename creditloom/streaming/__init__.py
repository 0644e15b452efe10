"""Structured Streaming jobs that score and monitor requests as they arrive."""

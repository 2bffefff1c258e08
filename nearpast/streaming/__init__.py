"""Restartable Structured Streaming jobs that handle late data without data loss."""

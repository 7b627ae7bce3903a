"""Structured Streaming jobs and their input sources."""

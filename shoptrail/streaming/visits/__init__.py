"""Streaming jobs for site visits and access logs."""

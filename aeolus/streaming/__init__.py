"""Structured Streaming versions of the live station jobs."""

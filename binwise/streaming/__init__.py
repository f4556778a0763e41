"""Structured Streaming versions of the queue refreshes."""

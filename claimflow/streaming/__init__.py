"""Structured Streaming versions of the loads, for claims that arrive continuously."""

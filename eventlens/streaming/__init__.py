"""Structured Streaming job execution and strategies for updating results incrementally."""

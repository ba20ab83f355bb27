"""Structured Streaming versions of the batch jobs, for processing uploads incrementally."""

"""Structured Streaming jobs over the revision event stream."""

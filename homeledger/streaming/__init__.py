"""Structured Streaming versions of the pipeline, each applying every micro-batch exactly once."""

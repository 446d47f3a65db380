"""Incremental refresh with Structured Streaming over newly saved feed pages."""

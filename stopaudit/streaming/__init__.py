"""Structured Streaming jobs over stop records arriving as files."""

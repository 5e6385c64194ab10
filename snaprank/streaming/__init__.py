"""Structured Streaming jobs over raw snapshot rows arriving as files."""

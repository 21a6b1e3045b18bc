"""Structured Streaming jobs over review messages and review export files."""

"""Readers and writers for review tables and raw review exports."""
from starlens.sources.tables import read_review_events, read_reviews, read_table

__all__ = ["read_review_events", "read_reviews", "read_table"]

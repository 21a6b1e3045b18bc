"""DataFrame operators over the review data model."""

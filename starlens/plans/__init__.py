"""End-to-end jobs: ingestion, validation, reports and table maintenance."""

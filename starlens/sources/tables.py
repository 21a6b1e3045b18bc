"""Parquet review tables.

Readers select only the model's columns so Catalyst can prune everything
else at the scan; callers add filters and they are pushed into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.schema import EVENT_SCHEMA, REVIEW_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed review table: product_id, user_id, rating, ts."""
    return read_table(spark, tables_dir, "reviews").select(*REVIEW_COLUMNS)


def read_review_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review messages as delivered: event_id, payload and arrival time."""
    return read_table(spark, tables_dir, "review_events").select(*EVENT_SCHEMA.fieldNames())

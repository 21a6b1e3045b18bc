"""Streaming ingestion of review export files landing in a watched folder.

Each new file is read once (the file source records processed files in the
checkpoint), every line is judged and parsed exactly as in batch ingestion,
and each micro-batch writes its accepted rows and its quarantined lines in
one pass to ``<root>/batch_id=<n>/outcome=...``, overwriting only its own
folder -- a batch replayed after a failure rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.plans.ingest import ACCEPTED, LANDING_SCHEMA, REJECTED, landing_rows
from starlens.schema import REVIEW_COLUMNS
from starlens.streaming.events import ALL_AVAILABLE

STREAM_LANDING_SCHEMA = T.StructType([*LANDING_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files appearing under ``path`` (a folder or glob) as a stream."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def stream_ingest_review_lines(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Start ingesting a stream of export lines into ``root``; returns the query.

    ``trigger`` is as in :mod:`starlens.streaming.events`.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        landing_rows(batch).write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/batch_id={batch_id}")

    return (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ALL_AVAILABLE))
        .start()
    )


def read_streamed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The typed reviews ingested so far."""
    landing = spark.read.schema(STREAM_LANDING_SCHEMA).parquet(root)
    return landing.where(F.col("outcome") == ACCEPTED).select(*REVIEW_COLUMNS)


def read_streamed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """value, reason of the lines quarantined so far."""
    landing = spark.read.schema(STREAM_LANDING_SCHEMA).parquet(root)
    return landing.where(F.col("outcome") == REJECTED).select("value", "reason")

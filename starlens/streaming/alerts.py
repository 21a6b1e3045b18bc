"""Alerts for products whose ratings of a day fall clearly below their record.

Review messages are counted once each, by their earliest copy.  A micro-batch writes
what it changes in the totals of each product and day.  Should an earlier copy of a
message turn up later, the old copy's share is taken back, so alerts can be raised and
withdrawn in any order of delivery.  After every batch the alerts of the days it
touched are published anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.ranking import LAST_CALENDAR_SECOND
from starlens.streaming.events import start_with_state

COPY = "event_id bigint, product_id string, day date, rating double, replaces boolean"
ALERT = "product_id string, n_reviews bigint, avg_rating double, record_rating double"


def write_product_records(reviews: DataFrame, path: str) -> None:
    """Store what the alerts compare with: the number and sum of all ratings of each product."""
    totals = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("record_n"), F.sum("rating").alias("record_sum"))
    totals.write.mode("error").parquet(path)


def _changes(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """product_id, day, n and total: what a batch adds to the totals, less what its copies replace."""
    copies = spark.read.schema(f"{COPY}, batch_id bigint").parquet(f"{path}/copies")
    new = copies.where(F.col("batch_id") == batch_id)
    replaced = new.where("replaces").select("event_id")
    old = copies.where(F.col("batch_id") < batch_id).join(replaced, "event_id").groupBy("event_id")
    old = old.agg(F.max_by(F.struct("product_id", "day", "rating"), "batch_id").alias("copy")).select("copy.*")
    signed = new.select("product_id", "day", "rating", F.lit(1).alias("sign")).unionByName(old.withColumn("sign", F.lit(-1)))
    return (
        signed.where("day is not null")
        .groupBy("product_id", "day")
        .agg(F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("rating")).alias("total"))
    )


def _publish(spark: SparkSession, path: str, record_path: str, batch_id: int, min_reviews: int, drop: float) -> None:
    """Write all alerts of the days that a batch changed, and a row without product for each such day."""
    changes = spark.read.schema("product_id string, n bigint, total double, batch_id bigint, day date").parquet(f"{path}/changes")
    days = changes.where(F.col("batch_id") == batch_id).select("day").distinct()
    # Changes are stored by day, so only the folders of these days are read.
    totals = changes.join(F.broadcast(days), "day", "left_semi").groupBy("product_id", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    # Multiplied out, so that whole-number ratings are compared exactly.
    low = F.col("total") * F.col("record_n") <= F.col("n") * (F.col("record_sum") - drop * F.col("record_n"))
    alerts = totals.where(F.col("n") >= min_reviews).join(spark.read.parquet(record_path), "product_id").where(low)
    rows = alerts.select(
        "day", "product_id", F.col("n").alias("n_reviews"), (F.col("total") / F.col("n")).alias("avg_rating"),
        (F.col("record_sum") / F.col("record_n")).alias("record_rating"),
    )
    rows.unionByName(days, allowMissingColumns=True).write.mode("overwrite").parquet(f"{path}/alerts/batch_id={batch_id}")


def stream_product_rating_alerts(
    stream: DataFrame,
    record_path: str,
    path: str,
    checkpoint: str,
    min_reviews: int = 5,
    drop: float = 0.5,
    trigger: dict | None = None,
):
    """Start flagging products rated ``drop`` or more below their record; returns the streaming query.

    ``stream`` holds review messages and ``record_path`` the table of
    :func:`write_product_records`.  A day counts from ``min_reviews`` messages on,
    by the UTC date of ts.  Products without a record raise no alert.  By
    default the job works through what is there and stops;
    ``trigger={"processingTime": "1 minute"}`` keeps it running.  Either way it goes
    on from ``checkpoint``, and a batch that is repeated overwrites its own files.
    """
    stamped = stream.withColumn("_batch_time", F.current_timestamp())
    per_event = stamped.groupBy("event_id").agg(
        F.min(F.struct("arrived", "product_id", "rating", "ts", "_batch_time")).alias("copy"),
        F.min("_batch_time").alias("first_batch"),
        F.max("_batch_time").alias("latest_batch"),
    )
    day = F.when(F.col("copy.ts").between(0, LAST_CALENDAR_SECOND), F.date_from_unix_date(F.floor(F.col("copy.ts") / 86400).cast("int")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.where("copy._batch_time = latest_batch").select(
            "event_id", "copy.product_id", day.alias("day"), "copy.rating", (F.col("first_batch") < F.col("latest_batch")).alias("replaces")
        )
        changed.write.mode("overwrite").parquet(f"{path}/copies/batch_id={batch_id}")
        changes = _changes(spark, path, batch_id)
        changes.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{path}/changes/batch_id={batch_id}")
        _publish(spark, path, record_path, batch_id, min_reviews, drop)

    return start_with_state(per_event, handle, checkpoint, trigger)


def read_product_rating_alerts(spark: SparkSession, path: str) -> DataFrame:
    """product_id, day, n_reviews, avg_rating and record_rating of the alerts that stand now."""
    published = spark.read.schema(f"day date, {ALERT}, batch_id bigint").parquet(f"{path}/alerts")
    latest = published.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return published.join(latest, ["day", "batch_id"]).where("product_id is not null").select(
        "product_id", "day", "n_reviews", "avg_rating", "record_rating"
    )


# Reference SQL (DuckDB) over ``review_events`` and ``reviews`` views, used by the tests.
PRODUCT_RATING_ALERTS_SQL = """
WITH once AS (
  SELECT UNNEST(ARG_MIN({'p': product_id, 'r': rating, 'ts': ts}, (arrived, product_id, rating, ts))) FROM review_events GROUP BY event_id
),
days AS (
  SELECT p AS product_id, DATE '1970-01-01' + CAST(ts // 86400 AS INT) AS day, COUNT(*) AS n, SUM(r) AS s
  FROM once WHERE ts BETWEEN 0 AND 253402300799 GROUP BY ALL HAVING COUNT(*) >= 5
),
records AS (SELECT product_id, COUNT(*) AS n, SUM(rating) AS s FROM reviews GROUP BY product_id)
SELECT d.product_id, d.day, d.n AS n_reviews, d.s / d.n AS avg_rating, r.s / r.n AS record_rating
FROM days d JOIN records r ON d.product_id = r.product_id WHERE d.s * r.n <= d.n * (r.s - 0.5 * r.n)
"""

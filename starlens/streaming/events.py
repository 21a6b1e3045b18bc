"""Streaming jobs over review messages.

Messages may be delivered more than once (same event_id and payload, later
arrival) and arrive out of event-time order.  Every job here counts each
event_id once and resumes from its checkpoint after a stop.

* :func:`land_review_events` appends each event once, taking its earliest
  copy, to a review-event table.  The state store remembers every event_id
  and the micro-batch that first delivered it; each micro-batch writes only
  its new ids, overwriting the folder of its own batch id -- so a batch
  replayed after a failure rewrites the same rows and nothing is lost or
  written twice.
* :func:`stream_user_rating_stats` reads the landed table as a stream and
  keeps per-user counts with state-store deduplication and aggregation,
  publishing changed users after every micro-batch.
* :func:`stream_top_rated_products` lands events and republishes the top
  products after each micro-batch.
* :func:`stream_hourly_review_counts` lands events and counts the on-time ones
  per event-time hour.  Arrival times tell when an hour can no longer change;
  it is then emitted once, and only hours still open are carried on.

Every job takes a ``trigger`` (the arguments of ``DataStreamWriter.trigger``); by
default it works through what is there and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.operators.ranking import top_rated_products
from starlens.schema import EVENT_SCHEMA
from starlens.sources import snapshots

LANDED_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
PAYLOAD = ("event_id", "product_id", "user_id", "rating", "ts", "arrived")
ALL_AVAILABLE = {"availableNow": True}
LEAST_STATE_PARTITIONS = 16
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Review messages as a stream of Parquet files landing under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _ensure_dir(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def read_landed_stream(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed review-event table read as a stream of its new batch folders.

    Downstream jobs read this rather than the raw messages: every event_id
    appears here with its earliest copy, so any further deduplication by
    event_id is exact whichever copy a micro-batch sees.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(table_path).select(*PAYLOAD)


def read_landed_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed review-event table: one row per event_id."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path).select(*PAYLOAD)


def start_with_state(
    updates: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None
):
    """Start giving the updated rows of a stream that keeps state to ``handle``; returns the streaming query.

    Every micro-batch opens and commits every partition of the state, however little
    it changes, so there are a few for each core: at most the session's number of
    shuffle partitions.  The state lies on the executors' disks, since it grows with
    every id and wouldn't fit in memory for long; a store that the session names is
    used instead.  The checkpoint keeps both choices for later starts.
    """
    spark = updates.sparkSession
    partitions, store = "spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore"
    most = max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    settings = {partitions: str(min(int(spark.conf.get(partitions)), most))}
    if spark.conf.get(f"{store}.providerClass", None) is None:
        settings |= {f"{store}.providerClass": _ROCKSDB, f"{store}.rocksdb.changelogCheckpointing.enabled": "true"}
    configured = {name: spark.conf.get(name, None) for name in settings}
    try:  # the stream runs in a copy of the session made here
        for name, value in settings.items():
            spark.conf.set(name, value)
        writer = updates.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or ALL_AVAILABLE)).start()
    finally:
        for name, value in configured.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def land_review_events(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    after_batch: Callable[[SparkSession, int], None] | None = None,
    trigger: dict | None = None,
):
    """Start landing review messages into ``table_path``; returns the streaming query.

    A state-store aggregate per event_id keeps the earliest copy seen and the
    first and latest micro-batch that delivered the id (each micro-batch is
    stamped with its own timestamp, which a replay reuses).  A micro-batch
    lands exactly the ids whose first batch is itself -- with their earliest
    copy among all copies delivered so far -- into
    ``<table_path>/batch_id=<n>``, overwriting only that folder.  Work per
    batch is proportional to the batch, not to the history.
    ``after_batch(spark, batch_id)`` runs once a batch has landed.
    """
    spark = stream.sparkSession
    _ensure_dir(spark, table_path)
    stamped = stream.withColumn("_batch_time", F.current_timestamp())
    per_event = stamped.groupBy("event_id").agg(
        F.min(F.struct("arrived", "product_id", "user_id", "rating", "ts")).alias("_first_copy"),
        F.min("_batch_time").alias("_first_batch"),
        F.max("_batch_time").alias("_latest_batch"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("_first_batch") == F.col("_latest_batch")).select(
            "event_id",
            *[F.col(f"_first_copy.{c}").alias(c) for c in ("product_id", "user_id", "rating", "ts", "arrived")],
        )
        fresh.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        if after_batch is not None:
            after_batch(batch.sparkSession, batch_id)

    return start_with_state(per_event, handle, checkpoint, trigger)


def stream_user_rating_stats(landed: DataFrame, changes_path: str, checkpoint: str, trigger: dict | None = None):
    """Start maintaining per-user statistics; returns the streaming query.

    ``landed`` is :func:`read_landed_stream` over the table kept by
    :func:`land_review_events`, so each event carries its earliest copy.
    Ids seen again (a landing batch replayed after a failure) are dropped by
    event_id in the state store.  After every micro-batch the changed users'
    rows are written to ``<changes_path>/batch_id=<n>``;
    :func:`read_user_rating_stats` reads the current table.
    """
    stats = landed.dropDuplicates(["event_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("rating").alias("rating_sum")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_path}/batch_id={batch_id}")

    return start_with_state(stats, publish, checkpoint, trigger)


def read_user_rating_stats(spark: SparkSession, changes_path: str) -> DataFrame:
    """user_id, n_reviews, rating_sum, avg_rating: each user's latest published row."""
    schema = "user_id string, n_reviews bigint, rating_sum double, batch_id bigint"
    changes = spark.read.schema(schema).parquet(changes_path)
    latest = changes.groupBy("user_id").agg(F.max_by(F.struct("n_reviews", "rating_sum"), "batch_id").alias("_s"))
    return latest.select(
        "user_id",
        F.col("_s.n_reviews").alias("n_reviews"),
        F.col("_s.rating_sum").alias("rating_sum"),
        (F.col("_s.rating_sum") / F.col("_s.n_reviews")).alias("avg_rating"),
    )


def stream_top_rated_products(
    stream: DataFrame, table_path: str, top_path: str, checkpoint: str, t: int = 10, trigger: dict | None = None
):
    """Land review messages and republish the top ``t`` products after each micro-batch.

    A user's new reviews move that user's mean and hence earlier scores, so
    each refresh ranks the whole landed table; the published list of batch
    n is written to ``<top_path>/batch_id=<n>``.
    """

    def refresh(spark: SparkSession, batch_id: int) -> None:
        top = top_rated_products(read_landed_events(spark, table_path), t)
        top.write.mode("overwrite").parquet(f"{top_path}/batch_id={batch_id}")

    return land_review_events(stream, table_path, checkpoint, after_batch=refresh, trigger=trigger)


def read_published_top(spark: SparkSession, top_path: str) -> DataFrame:
    """product_id, max_norm_rating of the latest published top list."""
    published = spark.read.schema("product_id string, max_norm_rating double, batch_id bigint").parquet(top_path)
    latest = published.agg(F.max("batch_id")).scalar()
    return published.where(F.col("batch_id") == latest).select("product_id", "max_norm_rating")


# A message counts toward its event-time hour if it arrives at most this many
# seconds after the hour closes.
LATENESS = 2 * 3600

_OPEN_HOURS = "window_start timestamp, user_id string, n bigint, n_rated bigint, rating_sum double"


def _deadline(window_start: Column) -> Column:
    """The latest arrival that counts toward the hour."""
    return window_start + F.make_dt_interval(secs=F.lit(3600 + LATENESS))


def _hourly_rows(events: DataFrame) -> DataFrame:
    hour = F.timestamp_seconds(F.col("ts") - F.pmod(F.col("ts"), F.lit(3600)))
    on_time = F.coalesce(F.col("arrived") <= _deadline(F.col("window_start")), F.lit(False))
    return events.select(*PAYLOAD, hour.alias("window_start")).withColumn("on_time", on_time)


def _per_hour(users: DataFrame) -> DataFrame:
    """The hourly counts of rows that each sum up one user's reviews in one hour."""
    return users.groupBy("window_start").agg(
        F.sum("n").alias("n_reviews"),
        F.count("user_id").alias("n_users"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("avg_rating"),
    )


def stream_hourly_review_counts(
    stream: DataFrame, table_path: str, out_path: str, checkpoint: str, trigger: dict | None = None
):
    """Land review messages and count the on-time ones by hour; returns the streaming query.

    Each event_id counts once, in the UTC hour of its earliest copy's ``ts``,
    if that copy arrived at most two hours after the hour closed; other events go
    to ``<out_path>/late``.  Messages have to come in order of arrival.  After a
    micro-batch has landed whole, hours whose deadline lies before its latest
    arrival are final and written to ``<out_path>/hours``.  What counts and when
    an hour closes depends on arrival times alone, so the result is the same for
    any batch sizes, stops and restarts, and one message with a far-off ``ts``
    closes nothing.

    Open hours are carried on as one row per hour and user in ``<out_path>/open``,
    a version for each batch; a batch replayed after a failure starts from
    the version before it.  Versions of this run that no replay needs are deleted.
    """
    open_root = f"{out_path}/open"
    written: list[int] = []

    def count_hours(spark: SparkSession, batch_id: int) -> None:
        rows = _hourly_rows(spark.read.schema(EVENT_SCHEMA).parquet(f"{table_path}/batch_id={batch_id}"))
        late = rows.where(~F.col("on_time")).select(*PAYLOAD)
        late.write.mode("overwrite").parquet(f"{out_path}/late/batch_id={batch_id}")
        users = rows.where("on_time").groupBy("window_start", "user_id").agg(
            F.count(F.lit(1)).alias("n"), F.count("rating").alias("n_rated"), F.sum("rating").alias("rating_sum")
        )
        if batch_id:
            before = spark.read.schema(_OPEN_HOURS).parquet(snapshots.version_path(open_root, batch_id))
            users = users.unionByName(before).groupBy("window_start", "user_id").agg(
                *[F.sum(c).alias(c) for c in ("n", "n_rated", "rating_sum")]
            )
        latest = rows.agg(F.max("arrived")).scalar()
        final = F.coalesce(_deadline(F.col("window_start")) < latest, F.lit(False))
        _per_hour(users.where(final)).write.mode("overwrite").parquet(f"{out_path}/hours/batch_id={batch_id}")
        users.where(~final).write.mode("overwrite").parquet(snapshots.version_path(open_root, batch_id + 1))
        written.append(batch_id + 1)
        while written[0] < batch_id:
            snapshots.remove_version(spark, open_root, written.pop(0))

    return land_review_events(stream, table_path, checkpoint, after_batch=count_hours, trigger=trigger)


def read_hourly_review_counts(spark: SparkSession, out_path: str, ended: bool = False) -> DataFrame:
    """window_start, n_reviews, n_users, avg_rating of the hours that are final.

    With ``ended`` the stream has ended for good, and the hours still open are final too.
    """
    schema = "window_start timestamp, n_reviews bigint, n_users bigint, avg_rating double, batch_id bigint"
    emitted = spark.read.schema(schema).parquet(f"{out_path}/hours").drop("batch_id")
    return emitted.unionByName(_per_hour(snapshots.read_latest(spark, f"{out_path}/open"))) if ended else emitted


# Reference SQL (DuckDB) over a ``review_events`` view, used by the tests.
_EARLIEST_SQL = """
WITH ev AS (
  SELECT event_id, arg_min(product_id, arrived) AS product_id, arg_min(user_id, arrived) AS user_id,
         arg_min(rating, arrived) AS rating, arg_min(ts, arrived) AS ts, MIN(arrived) AS arrived
  FROM review_events GROUP BY event_id
)
"""

LANDED_EVENTS_SQL = _EARLIEST_SQL + """
SELECT event_id, product_id, user_id, rating, ts, arrived FROM ev
"""

STREAM_USER_RATING_STATS_SQL = _EARLIEST_SQL + """
SELECT user_id, COUNT(*) AS n_reviews, SUM(rating) AS rating_sum, SUM(rating) / COUNT(*) AS avg_rating
FROM ev GROUP BY user_id
"""

STREAM_TOP_RATED_PRODUCTS_SQL = _EARLIEST_SQL + """
, totals AS (SELECT user_id, COUNT(*) AS n, SUM(rating) AS s FROM ev GROUP BY user_id)
SELECT e.product_id, MAX((e.rating * t.n - t.s) / t.n) AS max_norm_rating
FROM ev e JOIN totals t ON e.user_id = t.user_id
GROUP BY e.product_id ORDER BY max_norm_rating DESC, e.product_id LIMIT 10
"""

HOURLY_REVIEW_COUNTS_SQL = _EARLIEST_SQL + """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start, COUNT(*) AS n_reviews,
       COUNT(DISTINCT user_id) AS n_users, AVG(rating) AS avg_rating
FROM ev
WHERE arrived <= make_timestamp((ts - ts % 3600 + 3600 + 7200) * 1000000)
GROUP BY 1
"""

"""Keeping stored review tables current as review messages arrive.

* :func:`merge_events_into_reviews` upserts messages into the review table on
  (user_id, product_id, ts): a re-sent review replaces the stored one and new
  reviews are added.
* :class:`UserStatsStore` keeps per-user statistics by merging in batches of
  new messages instead of recomputing from all reviews, recording which
  event_ids it has applied so a batch is never counted twice.

Both write numbered snapshots (:mod:`starlens.sources.snapshots`), so every
update is a new committed version and a re-run is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.skew import skew_split_anti_join
from starlens.schema import REVIEW_COLUMNS
from starlens.sources import snapshots

MERGE_KEY = ("user_id", "product_id", "ts")
PAYLOAD = ("product_id", "user_id", "rating", "ts")
_STORED = "product_id string, user_id string, rating double, ts bigint, event_id bigint, arrived timestamp"


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: its earliest-arriving copy.

    Copies of a message share a payload, so the earliest copy is the minimum
    of an (arrived, payload) struct -- one partially aggregated ``groupBy``.
    """
    first = events.groupBy("event_id").agg(F.min(F.struct("arrived", *PAYLOAD)).alias("_e"))
    return first.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in PAYLOAD], F.col("_e.arrived").alias("arrived"))


def _merged(stored: DataFrame, events: DataFrame) -> DataFrame:
    """``stored`` (reviews with event_id and arrived, null for rows no message made) after ``events``, one row per id."""
    made = stored.where("event_id is not null")
    keyed = events.unionByName(made).where(F.col("ts").isNotNull())
    winners = keyed.groupBy(*MERGE_KEY).agg(F.max(F.struct("arrived", "event_id", "rating")).alias("_w"))
    winning_rows = winners.select(
        "product_id", "user_id", F.col("_w.rating").alias("rating"), "ts",
        F.col("_w.event_id").alias("event_id"), F.col("_w.arrived").alias("arrived"),
    )
    kept = skew_split_anti_join(stored.where("event_id is null"), winners, MERGE_KEY)
    return kept.select(*winning_rows.columns).unionByName(winning_rows)


def _unmerged(reviews: DataFrame) -> DataFrame:
    none = F.lit(None)
    return reviews.select(*REVIEW_COLUMNS, none.cast("bigint").alias("event_id"), none.cast("timestamp").alias("arrived"))


def merge_events_into_reviews(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """product_id, user_id, rating, ts, event_id: the review table after the upsert.

    Per (user_id, product_id, ts) key among the events, the event with the
    latest arrival wins (ties: the larger event_id) and replaces every stored
    row with that key; a null ts never matches.  Stored rows whose key no
    event has are kept unchanged, copies included, with a null event_id.
    The anti join that drops replaced rows is skew-split, so a review copied
    a huge number of times never lands in one task.
    """
    return _merged(_unmerged(reviews), distinct_events(events)).drop("arrived")


def _span() -> Column:
    """The 30-day span of ``ts`` that a review is stored under; null without a ``ts``.

    All times before 1970 share one span and so do all after 2101, so stray
    timestamps can't make ever more folders.
    """
    span = F.floor(F.col("ts") / F.lit(30 * 86400))
    return F.when(F.col("ts").isNotNull(), F.greatest(F.lit(-1), F.least(F.lit(1600), span)))


def _committed(spark: SparkSession, *roots: str) -> list[int]:
    """The versions that every one of ``roots`` has committed."""
    return sorted(set.intersection(*[set(snapshots.committed_versions(spark, root)) for root in roots]))


def _add_version(rows: DataFrame, ids: DataFrame, table_root: str) -> None:
    """Write ``rows`` by span and then the message ``ids`` they include; both together are a version."""
    roots = (table_root, f"{table_root}/applied")
    version = max(snapshots.next_version(rows.sparkSession, root) for root in roots)
    # Few files for each span, and several tasks for a large one.
    spread = rows.withColumn("span", _span()).hint("rebalance", F.col("span"))
    spread.write.mode("error").partitionBy("span").parquet(snapshots.version_path(roots[0], version))
    ids.write.mode("error").parquet(snapshots.version_path(roots[1], version))


def _read_spans(spark: SparkSession, table_root: str, spans: set[str] | None = None) -> DataFrame:
    """The stored reviews of the named ``spans`` (all by default), each from the newest version that has it."""
    newest = snapshots.newest_parts(spark, table_root, _committed(spark, table_root, f"{table_root}/applied"))
    paths = [path for name, path in newest.items() if spans is None or name in spans]
    return spark.read.schema(_STORED).parquet(*paths) if paths else spark.createDataFrame([], _STORED)


def read_review_table(spark: SparkSession, table_root: str) -> DataFrame:
    """product_id, user_id, rating, ts, event_id: the current rows of a stored review table."""
    return _read_spans(spark, table_root).drop("arrived")


def merge_events_into_table(spark: SparkSession, table_root: str, events: DataFrame) -> DataFrame:
    """Upsert ``events`` into the stored review table at ``table_root``.

    Reviews are stored by 30-day span of their ``ts``.  A merge can only change
    rows with the ``ts`` of a new message, so it reads and rewrites the spans of
    those and leaves all others as they are.  Each version also lists the ids it
    merged: a message delivered again in a later batch changes nothing.  An
    interrupted merge leaves an uncommitted version, which readers skip.
    """
    applied_root = f"{table_root}/applied"
    versions = _committed(spark, table_root, applied_root)
    applied = spark.read.schema("event_id bigint").parquet(*[snapshots.version_path(applied_root, v) for v in versions])
    # Matched against the batch's ids first, so the id history is scanned but not shuffled.
    already = applied.join(events.select("event_id"), "event_id", "left_semi")
    fresh = distinct_events(events.join(already, "event_id", "left_anti")).checkpoint(eager=True)
    touched = {f"span={row[0]}" for row in fresh.where("ts is not null").select(_span()).distinct().collect()}
    _add_version(_merged(_read_spans(spark, table_root, touched), fresh), fresh.select("event_id"), table_root)
    return read_review_table(spark, table_root)


def create_review_table(reviews: DataFrame, table_root: str) -> None:
    """Store ``reviews`` as version 1 of a review table."""
    _add_version(_unmerged(reviews), reviews.sparkSession.createDataFrame([], "event_id bigint"), table_root)


class UserStatsStore:
    """Stored per-user review statistics, maintained by merging event batches.

    Layout under ``root``: ``stats/`` (user_id, n_reviews, rating_sum) and
    ``applied/`` (the event_ids folded in by each version).  Version v of the
    store is committed when both ``stats/v`` and ``applied/v`` are; a batch
    interrupted midway leaves an uncommitted version that readers ignore.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stats_root = f"{self.root}/stats"
        self.applied_root = f"{self.root}/applied"

    def version(self) -> int | None:
        both = _committed(self.spark, self.stats_root, self.applied_root)
        return both[-1] if both else None

    def initialize(self, reviews: DataFrame) -> None:
        """Write base statistics from every review row (copies included)."""
        if self.version() is not None:
            raise FileExistsError(f"a user statistics store already exists at {self.root}")
        stats = reviews.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("n_reviews"), F.sum("rating").alias("rating_sum")
        )
        version = snapshots.write_next(stats, self.stats_root)
        empty = self.spark.createDataFrame([], "event_id bigint")
        empty.write.mode("error").parquet(snapshots.version_path(self.applied_root, version))

    def _applied_ids(self, upto: int) -> DataFrame:
        paths = [snapshots.version_path(self.applied_root, v) for v in snapshots.committed_versions(self.spark, self.applied_root) if v <= upto]
        return self.spark.read.schema("event_id bigint").parquet(*paths)

    def apply(self, events: DataFrame) -> int:
        """Fold a batch of review messages into the statistics.

        Each event_id counts once: copies within the batch collapse and ids
        applied by earlier versions are skipped, so applying the same batch
        twice changes nothing.  Returns the number of newly applied events.
        """
        current = self.version()
        if current is None:
            raise FileNotFoundError(f"no user statistics store at {self.root}")
        batch = distinct_events(events).select("event_id", "user_id", "rating")
        # The applied ids are matched against the batch's ids (the small,
        # build side, which adaptive execution broadcasts when its measured
        # size allows), so the id history is scanned but never shuffled.
        already = self._applied_ids(current).join(batch.select("event_id"), "event_id", "left_semi")
        fresh = batch.join(already, "event_id", "left_anti").checkpoint(eager=True)
        n_fresh = fresh.count()
        stats = self.spark.read.parquet(snapshots.version_path(self.stats_root, current))
        delta = fresh.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("rating").alias("rating_sum"))
        merged = stats.unionByName(delta).groupBy("user_id").agg(
            F.sum("n_reviews").alias("n_reviews"), F.sum("rating_sum").alias("rating_sum")
        )
        target = max(snapshots.next_version(self.spark, self.stats_root), snapshots.next_version(self.spark, self.applied_root))
        merged.write.mode("error").parquet(snapshots.version_path(self.stats_root, target))
        fresh.select("event_id").write.mode("error").parquet(snapshots.version_path(self.applied_root, target))
        return n_fresh

    def read(self) -> DataFrame:
        """user_id, n_reviews, rating_sum, avg_rating of the latest committed version."""
        current = self.version()
        if current is None:
            raise FileNotFoundError(f"no user statistics store at {self.root}")
        stats = self.spark.read.parquet(snapshots.version_path(self.stats_root, current))
        return stats.withColumn("avg_rating", F.col("rating_sum") / F.col("n_reviews"))


# Reference SQL (DuckDB) over ``reviews`` and ``review_events`` views, used by the tests.
_DISTINCT_EVENTS_SQL = """
WITH ev AS (
  SELECT event_id, arg_min(product_id, arrived) AS product_id, arg_min(user_id, arrived) AS user_id,
         arg_min(rating, arrived) AS rating, arg_min(ts, arrived) AS ts, MIN(arrived) AS arrived
  FROM review_events GROUP BY event_id
)
"""

MERGE_EVENTS_INTO_REVIEWS_SQL = _DISTINCT_EVENTS_SQL + """
, winners AS (
  SELECT user_id, product_id, ts, arg_max(rating, (arrived, event_id)) AS rating, MAX((arrived, event_id))[2] AS event_id
  FROM ev WHERE ts IS NOT NULL GROUP BY user_id, product_id, ts
)
SELECT r.product_id, r.user_id, r.rating, r.ts, CAST(NULL AS BIGINT) AS event_id
FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.user_id = r.user_id AND w.product_id = r.product_id AND w.ts = r.ts)
UNION ALL
SELECT product_id, user_id, rating, ts, event_id FROM winners
"""

INCREMENTAL_USER_STATS_SQL = _DISTINCT_EVENTS_SQL + """
, rows_ AS (SELECT user_id, rating FROM reviews UNION ALL SELECT user_id, rating FROM ev)
SELECT user_id, COUNT(*) AS n_reviews, SUM(rating) AS rating_sum, SUM(rating) / COUNT(*) AS avg_rating
FROM rows_ GROUP BY user_id
"""

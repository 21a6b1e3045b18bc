"""Bursts: runs of a product's reviews that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_review_bursts(reviews: DataFrame, gap: int = 86400, min_reviews: int = 5) -> DataFrame:
    """Every run of at least ``min_reviews`` reviews of a product with no more than ``gap`` seconds between neighbours.

    Rows without ts are left out; every other row counts.  Reviews in the same
    span of ``gap`` seconds always belong together, so only one row for each such
    span is ordered in time, however many reviews a best seller has.

    Returns product_id, first_ts, last_ts, n_reviews, n_users and avg_rating.
    """
    by_user = (
        reviews.where("ts is not null")
        .groupBy("product_id", F.floor(F.col("ts") / gap).alias("_span"), "user_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    )
    spans = by_user.groupBy("product_id", "_span").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    in_time = Window.partitionBy("product_id").orderBy("_span")
    apart = F.coalesce(F.col("_first") - F.lag("_last").over(in_time) > gap, F.lit(True))
    starts = spans.withColumn("_start", F.when(apart, F.col("_first"))).select(
        "product_id", "_span", F.last("_start", ignorenulls=True).over(in_time).alias("first_ts")
    )
    users = by_user.join(starts, ["product_id", "_span"]).groupBy("product_id", "first_ts", "user_id")
    bursts = users.agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.max("_last").alias("_last")).groupBy("product_id", "first_ts")
    sums = bursts.agg(
        F.max("_last").alias("last_ts"), F.sum("_n").alias("n_reviews"), F.count(F.lit(1)).alias("n_users"), F.sum("_s").alias("_s")
    )
    return sums.where(F.col("n_reviews") >= min_reviews).select(
        "product_id", "first_ts", "last_ts", "n_reviews", "n_users", (F.col("_s") / F.col("n_reviews")).alias("avg_rating")
    )


# Reference SQL (DuckDB) over a ``reviews`` view, used by the tests.
PRODUCT_REVIEW_BURSTS_SQL = """
WITH gaps AS (
  SELECT *, COALESCE(ts - LAG(ts) OVER (PARTITION BY product_id ORDER BY ts) > 86400, TRUE) AS starts
  FROM reviews WHERE ts IS NOT NULL
),
numbered AS (
  SELECT *, SUM(starts::INT) OVER (PARTITION BY product_id ORDER BY ts, starts DESC ROWS UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT product_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts, COUNT(*) AS n_reviews, COUNT(DISTINCT user_id) AS n_users,
       AVG(rating) AS avg_rating
FROM numbered GROUP BY product_id, burst HAVING COUNT(*) >= 5
"""

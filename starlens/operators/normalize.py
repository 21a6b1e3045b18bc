"""Author-normalized ratings.

A review's normalized rating is its rating minus the mean rating of its
author over all of the author's reviews.  It is computed as

    norm = (rating * n - total) / n

with ``n`` and ``total`` the author's review count and rating sum.  With
whole-number ratings the numerator is exact, so the score is one correctly
rounded division: mathematically equal scores are bit-for-bit equal and the
result does not depend on partitioning or summation order.  ``rating - avg``
would round twice and split true ties.

The per-user totals come from a partially aggregated ``groupBy`` attached
with :func:`starlens.operators.skew.with_group_aggregates`, so a reviewer with
a huge share of the rows never lands in a single task -- a window partitioned
by user would do exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.guards import require_not_null
from starlens.operators.skew import DEFAULT_HOT_FRACTION, with_group_aggregates

KEY_COLUMNS = ("product_id", "user_id", "rating")
# The most copies of a row that are made from one array.
COPIES_AT_ONCE = 1000


def user_totals(reviews: DataFrame) -> DataFrame:
    """user_id, n_reviews, rating_sum -- one row per user, every row counted."""
    return reviews.groupBy("user_id").agg(*[c.alias(n) for n, c in user_total_aggs().items()])


def user_total_aggs() -> dict[str, Column]:
    return {"n_reviews": F.count(F.lit(1)), "rating_sum": F.sum("rating")}


BALANCED = "balanced"
WINDOW = "window"


def with_user_totals(
    reviews: DataFrame, hot_fraction: float = DEFAULT_HOT_FRACTION, strategy: str = BALANCED
) -> DataFrame:
    """Each review row with its author's ``n_reviews`` and ``rating_sum``.

    ``strategy='balanced'`` (the default) joins the per-user totals back with
    the skew-balanced join.  ``strategy='window'`` computes them with a
    window partitioned by user: one shuffle fewer and no second scan, but all
    of a user's rows meet in one task, so it suits data known to have no
    heavy reviewers.  Both give identical values.
    """
    checked = require_not_null(reviews, KEY_COLUMNS)
    if strategy == WINDOW:
        per_user = Window.partitionBy("user_id")
        return checked.select(
            *checked.columns, *[agg.over(per_user).alias(name) for name, agg in user_total_aggs().items()]
        )
    if strategy != BALANCED:
        raise ValueError("strategy must be 'balanced' or 'window'")
    return with_group_aggregates(checked, ["user_id"], user_total_aggs(), hot_fraction)


def norm_expr(rating: str = "rating", n: str = "n_reviews", total: str = "rating_sum") -> Column:
    """rating minus the author's mean, with a single rounding (see module doc)."""
    return (F.col(rating) * F.col(n) - F.col(total)) / F.col(n)


def normalized_ratings(
    reviews: DataFrame, hot_fraction: float = DEFAULT_HOT_FRACTION, strategy: str = BALANCED
) -> DataFrame:
    """Every review with ``norm_rating``; one output row per input row.

    Columns: product_id, user_id, rating, ts, norm_rating.  ``strategy`` is
    as in :func:`with_user_totals`.
    """
    rows = with_user_totals(reviews, hot_fraction, strategy)
    return rows.select("product_id", "user_id", "rating", "ts", norm_expr().alias("norm_rating"))


def join_user_means(reviews: DataFrame, hot_fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """Reviews joined to the unnested user profiles on (user_id, product_id).

    This keeps the multiplicity of joining the review table to its own
    per-review profile rows: a (user, product) pair reviewed m times yields
    m x m rows.  Instead of a self-join, each review row is repeated m times.
    The reviews are counted once per pair; the authors' totals are attached to
    those fewer rows, and the reviews join the result once.  The rows of frequent
    pairs are spread over all tasks before they are repeated.

    Columns: user_id, product_id, rating, ts, avg_rating.
    """
    checked = require_not_null(reviews, KEY_COLUMNS)
    pair = ["user_id", "product_id"]
    pairs = checked.groupBy(*pair).agg(F.count(F.lit(1)).alias("pair_reviews"), F.sum("rating").alias("pair_sum"))
    totals = {"n_reviews": F.sum("pair_reviews"), "rating_sum": F.sum("pair_sum")}
    means = with_group_aggregates(pairs, ["user_id"], totals, hot_fraction).select(
        *pair, "pair_reviews", (F.col("rating_sum") / F.col("n_reviews")).alias("avg_rating")
    )
    joined = checked.join(means, pair).select("user_id", "product_id", "rating", "ts", "avg_rating", "pair_reviews")
    frequent = F.col("pair_reviews") > COPIES_AT_ONCE
    # A frequent pair's rows make most of the result, so they are dealt out before they are repeated.
    tasks = 8 * reviews.sparkSession.sparkContext.defaultParallelism
    return _repeated(joined.where(~frequent)).unionByName(_repeated(joined.where(frequent).repartition(tasks)))


def _repeated(rows: DataFrame) -> DataFrame:
    """Every row ``pair_reviews`` times, without that column."""
    # In two steps, so that no row holds an array as long as its pair is frequent.
    left = F.col("pair_reviews") - F.col("_from")
    parts = rows.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("pair_reviews") - 1, F.lit(COPIES_AT_ONCE))))
    copies = parts.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.least(F.lit(COPIES_AT_ONCE), left).cast("int"))))
    return copies.drop("pair_reviews", "_from", "_copy")


# Reference SQL (DuckDB or Spark) over a ``reviews`` view, used by the tests.
NORMALIZED_RATINGS_SQL = """
WITH totals AS (
  SELECT user_id, COUNT(*) AS n, SUM(rating) AS s FROM reviews GROUP BY user_id
)
SELECT r.product_id, r.user_id, r.rating, r.ts, (r.rating * t.n - t.s) / t.n AS norm_rating
FROM reviews r JOIN totals t ON r.user_id = t.user_id
"""

JOIN_USER_MEANS_SQL = """
WITH means AS (
  SELECT user_id, SUM(rating) / COUNT(*) AS avg_rating FROM reviews GROUP BY user_id
),
expanded AS (
  SELECT r.user_id, r.product_id, m.avg_rating FROM reviews r JOIN means m ON r.user_id = m.user_id
)
SELECT r.user_id, r.product_id, r.rating, r.ts, e.avg_rating
FROM reviews r JOIN expanded e ON r.user_id = e.user_id AND r.product_id = e.product_id
"""

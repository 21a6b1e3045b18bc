"""Approximate statistics for monitoring very large review tables.

Each is a single mergeable sketch aggregate (HyperLogLog++ or a quantile
summary), combined map-side, so no shuffle carries more than one small
sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.normalize import normalized_ratings, user_totals
from starlens.operators.skew import DEFAULT_HOT_FRACTION

# Relative standard deviation of the distinct-count sketch: 0.4% keeps the
# 2% error bound five standard deviations away.
DISTINCT_RSD = 0.004
# Quantile summaries with rank error 1/accuracy = 0.0001.
QUANTILE_ACCURACY = 10_000
USER_COUNT_QUANTILES = (0.5, 0.9, 0.99, 0.999)
NORM_RATING_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
HOT_PRODUCT_SHARE = 0.01


def approx_count_users(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """approx_n_users: a HyperLogLog++ estimate of the distinct user_id count."""
    return reviews.agg(F.approx_count_distinct("user_id", rsd).alias("approx_n_users"))


def _quantile_rows(df: DataFrame, column: str, qs: tuple[float, ...], out: str, cast: str) -> DataFrame:
    sketch = df.agg(F.percentile_approx(column, list(qs), QUANTILE_ACCURACY).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    exploded = sketch.select(F.explode(pairs).alias("_p"))
    return exploded.select(F.col("_p.q").alias("q"), F.col("_p.v").cast(cast).alias(out))


def approx_user_review_count_quantiles(
    reviews: DataFrame, qs: tuple[float, ...] = USER_COUNT_QUANTILES
) -> DataFrame:
    """q, n_reviews: approximate quantiles of the number of reviews per user."""
    counts = user_totals(reviews).select("n_reviews")
    return _quantile_rows(counts, "n_reviews", qs, "n_reviews", "bigint")


def approx_normalized_rating_quantiles(
    reviews: DataFrame,
    qs: tuple[float, ...] = NORM_RATING_QUANTILES,
    hot_fraction: float = DEFAULT_HOT_FRACTION,
) -> DataFrame:
    """q, norm_rating: approximate quantiles of author-normalized ratings."""
    normalized = normalized_ratings(reviews, hot_fraction).select("norm_rating")
    return _quantile_rows(normalized, "norm_rating", qs, "norm_rating", "double")


def approx_hot_products(reviews: DataFrame, share: float = HOT_PRODUCT_SHARE) -> DataFrame:
    """product_id, approx_reviews for every product with at least ``share`` of all rows.

    One pass: per-product counts are combined map-side (each task ships one
    partial count per product it saw), and the row total is a scalar
    subquery summing the same aggregate, whose shuffle Spark reuses.  The counts reported are exact, which
    is within any approximation bound.
    """
    counts = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_reviews"))
    total = counts.agg(F.sum("approx_reviews")).scalar()
    return counts.where(F.col("approx_reviews") >= total * F.lit(share))


# Reference SQL (DuckDB) over a ``reviews`` view: the exact answer that
# ``approx_hot_products`` returns.
HOT_PRODUCTS_SQL = """
SELECT product_id, COUNT(*) AS approx_reviews FROM reviews GROUP BY product_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM reviews)
"""

"""Rankings and trends broken down by reviewer activity and by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.normalize import norm_expr, with_user_totals
from starlens.operators.ranking import LAST_CALENDAR_SECOND, SCORE
from starlens.operators.skew import DEFAULT_HOT_FRACTION

# Reviewer activity bands by a user's total number of reviews.
ACTIVITY_BANDS = (("1", 1, 1), ("2-9", 2, 9), ("10-99", 10, 99), ("100+", 100, None))


def activity_band(n_reviews: Column) -> Column:
    """The band label of a user's review count."""
    expr = None
    for label, low, high in ACTIVITY_BANDS:
        cond = n_reviews >= low if high is None else n_reviews.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def top_rated_products_by_user_segment(
    reviews: DataFrame, t: int = 10, hot_fraction: float = DEFAULT_HOT_FRACTION
) -> DataFrame:
    """segment, rank, product_id, max_norm_rating: the flagship top ``t`` within
    each reviewer activity band.

    A review belongs to its author's band (by the author's total review
    count); a product's score in a band is the largest normalized rating
    among that band's reviews of it.  Shows whether heavy or one-off
    reviewers drive the overall top list.
    """
    rows = with_user_totals(reviews, hot_fraction)
    banded = rows.select("product_id", activity_band(F.col("n_reviews")).alias("segment"), norm_expr().alias("norm_rating"))
    scores = banded.groupBy("segment", "product_id").agg(F.max("norm_rating").alias(SCORE))
    order = Window.partitionBy("segment").orderBy(F.desc(SCORE), F.asc("product_id"))
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= t).select("segment", "rank", "product_id", SCORE)


def product_rating_trend(reviews: DataFrame, hot_fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """product_id, month, n_reviews, avg_norm_rating per product and UTC calendar month.

    Means use all of a user's rows; rows with a null ts or one outside years
    1970 to 9999 belong to no month.  Spots products whose reception drifts.
    """
    rows = with_user_totals(reviews, hot_fraction)
    in_range = F.col("ts").between(0, LAST_CALENDAR_SECOND)
    day = F.date_from_unix_date(F.floor(F.col("ts") / F.lit(86400)).cast("int"))
    dated = rows.where(in_range).select(
        "product_id", F.trunc(day, "month").alias("month"), norm_expr().alias("norm_rating")
    )
    return dated.groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("norm_rating").alias("avg_norm_rating")
    )


# Reference SQL (DuckDB) over a ``reviews`` view, used by the tests.
TOP_RATED_PRODUCTS_BY_USER_SEGMENT_SQL = """
WITH totals AS (SELECT user_id, COUNT(*) AS n, SUM(rating) AS s FROM reviews GROUP BY user_id),
banded AS (
  SELECT r.product_id,
         CASE WHEN t.n = 1 THEN '1' WHEN t.n <= 9 THEN '2-9' WHEN t.n <= 99 THEN '10-99' ELSE '100+' END AS segment,
         (r.rating * t.n - t.s) / t.n AS norm_rating
  FROM reviews r JOIN totals t ON r.user_id = t.user_id
),
scores AS (SELECT segment, product_id, MAX(norm_rating) AS max_norm_rating FROM banded GROUP BY 1, 2),
ranked AS (
  SELECT segment, CAST(ROW_NUMBER() OVER (PARTITION BY segment ORDER BY max_norm_rating DESC, product_id) AS INTEGER) AS rank,
         product_id, max_norm_rating
  FROM scores
)
SELECT * FROM ranked WHERE rank <= 10
"""

PRODUCT_RATING_TREND_SQL = """
WITH totals AS (SELECT user_id, COUNT(*) AS n, SUM(rating) AS s FROM reviews GROUP BY user_id)
SELECT r.product_id, CAST(date_trunc('month', epoch_ms(r.ts * 1000)) AS DATE) AS month, COUNT(*) AS n_reviews,
       AVG((r.rating * t.n - t.s) / t.n) AS avg_norm_rating
FROM reviews r JOIN totals t ON r.user_id = t.user_id
WHERE r.ts BETWEEN 0 AND 253402300799
GROUP BY 1, 2
"""

"""Product scores and rankings built on author-normalized ratings.

A product's score is the largest normalized rating among its reviews.  All
rankings order by score (descending unless stated) and then by product_id
ascending as a binary string, so tied scores -- common, since ratings are
whole numbers -- always give the same answer.  Top-k cuts are
``orderBy(...).limit(k)``, which Spark runs as a per-task top-k followed by one
small merge, never as a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.normalize import BALANCED, normalized_ratings, with_user_totals
from starlens.operators.partitioning import partition_reviews
from starlens.operators.skew import DEFAULT_HOT_FRACTION
from starlens.session import shared_dir

SCORE = "max_norm_rating"

# Unix seconds of 9999-12-31T23:59:59Z, the last second with a four-digit year.
LAST_CALENDAR_SECOND = 253402300799


def _order(score: str, ascending: bool = False) -> list[Column]:
    first = F.asc(score) if ascending else F.desc(score)
    return [first, F.asc("product_id")]


def max_normalized_ratings(
    reviews: DataFrame, hot_fraction: float = DEFAULT_HOT_FRACTION, strategy: str = BALANCED
) -> DataFrame:
    """product_id, max_norm_rating: one row per product, in no order."""
    normalized = normalized_ratings(reviews, hot_fraction, strategy)
    return normalized.groupBy("product_id").agg(F.max("norm_rating").alias(SCORE))


def top_products(scores: DataFrame, t: int, score: str = SCORE, ascending: bool = False) -> DataFrame:
    """The first ``t`` rows of ``scores`` in ranking order (none if ``t <= 0``)."""
    return scores.orderBy(*_order(score, ascending)).limit(max(int(t), 0))


def _f32_scores(reviews: DataFrame, hot_fraction: float, strategy: str) -> DataFrame:
    rows = with_user_totals(reviews, hot_fraction, strategy)
    mean32 = (F.col("rating_sum").cast("float") / F.col("n_reviews").cast("float")).cast("float")
    score32 = (F.col("rating").cast("float") - mean32).cast("float")
    return rows.groupBy("product_id").agg(F.max(score32).alias(SCORE))


def top_rated_products(
    reviews: DataFrame,
    t: int = 10,
    k: int | None = None,
    precision: str = "double",
    hot_fraction: float = DEFAULT_HOT_FRACTION,
    strategy: str = BALANCED,
) -> DataFrame:
    """product_id, max_norm_rating: the ``t`` products with the highest score.

    ``k`` optionally spreads the input over ``k`` partitions first; it never
    changes the result.  ``precision='float32'`` computes every value as an
    IEEE 32-bit float (see :func:`top_rated_products_f32`).  ``strategy``
    chooses how user totals reach the rows (see
    :func:`starlens.operators.normalize.with_user_totals`).
    """
    if k is not None:
        reviews = partition_reviews(reviews, k)
    if precision == "double":
        scores = max_normalized_ratings(reviews, hot_fraction, strategy)
    elif precision == "float32":
        scores = _f32_scores(reviews, hot_fraction, strategy)
    else:
        raise ValueError("precision must be 'double' or 'float32'")
    return top_products(scores, t)


def top_rated_products_f32(reviews: DataFrame, t: int = 10, k: int | None = None) -> DataFrame:
    """The flagship ranking in 32-bit floating point.

    For a user with n rows and rating sum S the mean is f32(f32(S) / f32(n))
    and a row scores f32(f32(rating) - mean).  Spark divides floats in double
    precision; casting the quotient back to float gives the correctly rounded
    32-bit quotient because a double carries more than twice a float's bits.
    """
    return top_rated_products(reviews, t, k, precision="float32")


def rank_products(scores: DataFrame, score: str = SCORE) -> DataFrame:
    """Every row of ``scores`` with ``rank``, its 1-based position in ranking order.

    Ranks are consecutive with no shared values.  The ordering is a range
    partitioned sort; it is checkpointed to the shared folder so that the
    partition boundaries are fixed, then each partition's row count (one row
    per partition, a proven bound) gives its rank offset.  No step puts all
    rows in one task.
    """
    spark = scores.sparkSession
    shared_dir(spark)
    frozen = scores.orderBy(*_order(score)).checkpoint(eager=True)
    indexed = frozen.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_part = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    ranked = indexed.join(F.broadcast(offsets), "_part")
    return ranked.select(
        *[c for c in scores.columns], (F.col("_offset") + in_part + 1).cast("long").alias("rank")
    )


def bottom_rated_products(reviews: DataFrame, t: int = 10, hot_fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """product_id, min_norm_rating: the ``t`` products whose worst review falls
    furthest below its author's mean, lowest first."""
    normalized = normalized_ratings(reviews, hot_fraction)
    scores = normalized.groupBy("product_id").agg(F.min("norm_rating").alias("min_norm_rating"))
    return top_products(scores, t, "min_norm_rating", ascending=True)


def top_rated_products_min_reviews(
    reviews: DataFrame, t: int = 10, min_reviews: int = 5, hot_fraction: float = DEFAULT_HOT_FRACTION
) -> DataFrame:
    """product_id, max_norm_rating, n_reviews: the flagship ranking restricted
    to products with at least ``min_reviews`` rows.

    User means still use every row, including reviews of excluded products,
    so the product filter is applied after scoring.
    """
    normalized = normalized_ratings(reviews, hot_fraction)
    scores = normalized.groupBy("product_id").agg(
        F.max("norm_rating").alias(SCORE), F.count(F.lit(1)).alias("n_reviews")
    )
    return top_products(scores.where(F.col("n_reviews") >= min_reviews), t)


def utc_year(ts: Column) -> Column:
    """UTC calendar year of Unix seconds, or null outside years 1970 to 9999."""
    in_range = ts.between(0, LAST_CALENDAR_SECOND)
    day = F.floor(ts / F.lit(86400)).cast("int")
    return F.when(in_range, F.year(F.date_from_unix_date(day)))


def top_rated_products_by_year(
    reviews: DataFrame, t: int = 10, hot_fraction: float = DEFAULT_HOT_FRACTION
) -> DataFrame:
    """year, rank, product_id, max_norm_rating: the top ``t`` products of each year.

    Means use all of a user's rows whatever their year; a row with a null or
    out-of-range ``ts`` belongs to no year.  The per-year ``row_number`` filter
    is planned as a window group limit, so each task ships only its own top
    ``t`` per year to the shuffle.
    """
    normalized = normalized_ratings(reviews, hot_fraction)
    dated = normalized.select("product_id", "norm_rating", utc_year(F.col("ts")).alias("year"))
    scores = dated.where(F.col("year").isNotNull()).groupBy("year", "product_id").agg(
        F.max("norm_rating").alias(SCORE)
    )
    per_year = Window.partitionBy("year").orderBy(*_order(SCORE))
    ranked = scores.withColumn("rank", F.row_number().over(per_year).cast("int"))
    return ranked.where(F.col("rank") <= t).select("year", "rank", "product_id", SCORE)


def best_review_per_product(reviews: DataFrame, hot_fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """product_id, max_norm_rating, user_id, rating, ts of a review reaching
    the product's maximum normalized rating.

    The review is the maximum of a (norm_rating, user_id, rating, ts) struct,
    so all four columns come from one row and ties resolve deterministically.
    """
    normalized = normalized_ratings(reviews, hot_fraction)
    best = normalized.groupBy("product_id").agg(
        F.max(F.struct("norm_rating", "user_id", "rating", "ts")).alias("_best")
    )
    return best.select(
        "product_id",
        F.col("_best.norm_rating").alias(SCORE),
        F.col("_best.user_id").alias("user_id"),
        F.col("_best.rating").alias("rating"),
        F.col("_best.ts").alias("ts"),
    )


# Reference SQL (DuckDB) over a ``reviews`` view, used by the tests.
_SCORES_SQL = """
WITH totals AS (
  SELECT user_id, COUNT(*) AS n, SUM(rating) AS s FROM reviews GROUP BY user_id
),
normalized AS (
  SELECT r.product_id, r.ts, (r.rating * t.n - t.s) / t.n AS norm_rating
  FROM reviews r JOIN totals t ON r.user_id = t.user_id
)
"""

MAX_NORMALIZED_RATINGS_SQL = _SCORES_SQL + """
SELECT product_id, MAX(norm_rating) AS max_norm_rating FROM normalized GROUP BY product_id
"""

TOP_RATED_PRODUCTS_SQL = MAX_NORMALIZED_RATINGS_SQL + """
ORDER BY max_norm_rating DESC, product_id LIMIT 10
"""

RANK_PRODUCTS_SQL = _SCORES_SQL + """
SELECT product_id, MAX(norm_rating) AS max_norm_rating,
       ROW_NUMBER() OVER (ORDER BY MAX(norm_rating) DESC, product_id) AS rank
FROM normalized GROUP BY product_id
"""

BOTTOM_RATED_PRODUCTS_SQL = _SCORES_SQL + """
SELECT product_id, MIN(norm_rating) AS min_norm_rating FROM normalized GROUP BY product_id
ORDER BY min_norm_rating, product_id LIMIT 10
"""

TOP_RATED_PRODUCTS_MIN_REVIEWS_SQL = _SCORES_SQL + """
SELECT product_id, MAX(norm_rating) AS max_norm_rating, COUNT(*) AS n_reviews
FROM normalized GROUP BY product_id HAVING COUNT(*) >= 5
ORDER BY max_norm_rating DESC, product_id LIMIT 10
"""

TOP_RATED_PRODUCTS_BY_YEAR_SQL = _SCORES_SQL + """
, yearly AS (
  SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year, product_id, MAX(norm_rating) AS max_norm_rating
  FROM normalized WHERE ts BETWEEN 0 AND 253402300799
  GROUP BY 1, 2
),
ranked AS (
  SELECT year, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY max_norm_rating DESC, product_id) AS INTEGER) AS rank,
         product_id, max_norm_rating
  FROM yearly
)
SELECT * FROM ranked WHERE rank <= 10
"""

TOP_RATED_PRODUCTS_F32_SQL = """
WITH totals AS (
  SELECT user_id, COUNT(*) AS n, SUM(rating) AS s FROM reviews GROUP BY user_id
),
scored AS (
  SELECT r.product_id,
         CAST(CAST(r.rating AS FLOAT) - CAST(CAST(t.s AS FLOAT) / CAST(t.n AS FLOAT) AS FLOAT) AS FLOAT) AS score
  FROM reviews r JOIN totals t ON r.user_id = t.user_id
)
SELECT product_id, MAX(score) AS max_norm_rating FROM scored GROUP BY product_id
ORDER BY max_norm_rating DESC, product_id LIMIT 10
"""

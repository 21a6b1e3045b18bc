"""Data-quality checks and per-pair / per-product profiles of a review table."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.normalize import normalized_ratings
from starlens.operators.skew import DEFAULT_HOT_FRACTION
from starlens.schema import REVIEW_COLUMNS

VALID_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)
CHECKS = (
    "rows",
    "duplicate_rows",
    "repeat_pairs",
    "null_ts",
    "rating_out_of_range",
    "untrimmed_or_empty_id",
)


def _untrimmed_or_empty(c: str):
    return (F.col(c) == "") | F.col(c).rlike(r"^\s|\s$")


def review_quality_summary(reviews: DataFrame) -> DataFrame:
    """check_name, n_rows: six load checks, each always present.

    * rows -- all rows;
    * duplicate_rows -- rows minus distinct rows (all four columns, nulls equal);
    * repeat_pairs -- (user_id, product_id) pairs with two or more rows;
    * null_ts -- rows with a null ts;
    * rating_out_of_range -- rating not one of 1..5 (NaN included);
    * untrimmed_or_empty_id -- an empty ID or one starting or ending in white space.

    One scan: rows are grouped by all four columns (exact copies collapse
    map-side, and grouping treats nulls as equal), those groups by
    (user_id, product_id), and the pair rows summed; every step is a
    partial plus final aggregate, so heavily copied rows never meet in one
    task.
    """
    rows = reviews.select(*REVIEW_COLUMNS)
    distinct_rows = rows.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("m"))

    def weighted(cond):
        return F.when(cond, F.col("m")).otherwise(F.lit(0))

    flagged = distinct_rows.select(
        "user_id",
        "product_id",
        "m",
        weighted(F.col("ts").isNull()).alias("null_ts"),
        weighted(~F.col("rating").isin(*VALID_RATINGS) | F.col("rating").isNull()).alias("out_of_range"),
        weighted(_untrimmed_or_empty("product_id") | _untrimmed_or_empty("user_id")).alias("bad_id"),
    )
    pairs = flagged.groupBy("user_id", "product_id").agg(
        F.sum("m").alias("n"),
        F.count(F.lit(1)).alias("d"),
        F.sum("null_ts").alias("null_ts"),
        F.sum("out_of_range").alias("out_of_range"),
        F.sum("bad_id").alias("bad_id"),
    )
    totals = pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("n") - F.sum("d"), F.lit(0)).alias("duplicate_rows"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_pairs"),
        F.coalesce(F.sum("null_ts"), F.lit(0)).alias("null_ts"),
        F.coalesce(F.sum("out_of_range"), F.lit(0)).alias("rating_out_of_range"),
        F.coalesce(F.sum("bad_id"), F.lit(0)).alias("untrimmed_or_empty_id"),
    )
    stacked = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in CHECKS)
    return totals.selectExpr(f"stack({len(CHECKS)}, {stacked}) as (check_name, n_rows)")


def repeat_review_pairs(reviews: DataFrame) -> DataFrame:
    """(user, product) pairs with two or more rows and how their reviews differ.

    Columns: user_id, product_id, n_reviews, n_distinct_ratings, min_rating,
    max_rating, first_ts, last_ts (smallest and largest non-null ts).
    """
    pairs = reviews.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("rating").alias("n_distinct_ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return pairs.where(F.col("n_reviews") >= 2)


def product_rating_profile(reviews: DataFrame, hot_fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """Per product: n_reviews, n_users, avg_rating, avg_norm_rating,
    max_norm_rating, min_norm_rating over its rows (copies included)."""
    normalized = normalized_ratings(reviews, hot_fraction)
    return normalized.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
        F.avg("norm_rating").alias("avg_norm_rating"),
        F.max("norm_rating").alias("max_norm_rating"),
        F.min("norm_rating").alias("min_norm_rating"),
    )


def id_spelling_variants(reviews: DataFrame) -> DataFrame:
    """User and product IDs that differ only in the case of A-Z or in white space around them.

    kind ('user' or 'product'), id (as written), n_reviews, and main_id: the ID with
    the most reviews among its variants, the smallest in binary order if several have.
    IDs without a variant are left out.  The reviews are counted in one pass.
    """
    ids = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"{k}_id").alias("id")) for k in ("user", "product")])
    counts = reviews.select(F.explode(ids).alias("x")).groupBy("x.kind", "x.id").agg(F.count(F.lit(1)).alias("n_reviews"))
    trimmed = F.regexp_replace("id", r"^[\x09-\x0D\x20]+|[\x09-\x0D\x20]+\z", "")
    spelling = F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    variants = Window.partitionBy("kind", spelling)
    return (
        counts.where("id is not null")
        .withColumns(
            {
                "main_id": F.min(F.struct(-F.col("n_reviews"), "id")).over(variants)["id"],
                "_variants": F.count(F.lit(1)).over(variants),
            }
        )
        .where("_variants > 1")
        .select("kind", "id", "n_reviews", "main_id")
    )


# Reference SQL (DuckDB) over a ``reviews`` view, used by the tests.
REVIEW_QUALITY_SUMMARY_SQL = r"""
WITH base AS (
  SELECT COUNT(*) AS rows_,
         COUNT(*) FILTER (WHERE ts IS NULL) AS null_ts,
         COUNT(*) FILTER (WHERE rating IS NULL OR isnan(rating) OR rating NOT IN (1, 2, 3, 4, 5)) AS out_of_range,
         COUNT(*) FILTER (WHERE product_id = '' OR user_id = ''
                          OR regexp_matches(product_id, '^\s|\s$') OR regexp_matches(user_id, '^\s|\s$')) AS untrimmed
  FROM reviews
),
d AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT product_id, user_id, rating, ts FROM reviews)),
p AS (SELECT COUNT(*) AS n FROM (SELECT user_id, product_id FROM reviews GROUP BY 1, 2 HAVING COUNT(*) >= 2))
SELECT 'rows' AS check_name, rows_ AS n_rows FROM base
UNION ALL SELECT 'duplicate_rows', rows_ - (SELECT n FROM d) FROM base
UNION ALL SELECT 'repeat_pairs', (SELECT n FROM p)
UNION ALL SELECT 'null_ts', null_ts FROM base
UNION ALL SELECT 'rating_out_of_range', out_of_range FROM base
UNION ALL SELECT 'untrimmed_or_empty_id', untrimmed FROM base
"""

REPEAT_REVIEW_PAIRS_SQL = """
SELECT user_id, product_id, COUNT(*) AS n_reviews, COUNT(DISTINCT rating) AS n_distinct_ratings,
       MIN(rating) AS min_rating, MAX(rating) AS max_rating, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM reviews GROUP BY user_id, product_id HAVING COUNT(*) >= 2
"""

PRODUCT_RATING_PROFILE_SQL = """
WITH totals AS (SELECT user_id, COUNT(*) AS n, SUM(rating) AS s FROM reviews GROUP BY user_id),
normalized AS (
  SELECT r.product_id, r.user_id, r.rating, (r.rating * t.n - t.s) / t.n AS norm_rating
  FROM reviews r JOIN totals t ON r.user_id = t.user_id
)
SELECT product_id, COUNT(*) AS n_reviews, COUNT(DISTINCT user_id) AS n_users, AVG(rating) AS avg_rating,
       AVG(norm_rating) AS avg_norm_rating, MAX(norm_rating) AS max_norm_rating, MIN(norm_rating) AS min_norm_rating
FROM normalized GROUP BY product_id
"""

ID_SPELLING_VARIANTS_SQL = """
WITH ids AS (
  SELECT 'user' AS kind, user_id AS id, COUNT(*) AS n_reviews FROM reviews GROUP BY user_id
  UNION ALL SELECT 'product', product_id, COUNT(*) FROM reviews GROUP BY product_id
),
spelled AS (
  SELECT *, translate(trim(id, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
  FROM ids
)
SELECT kind, id, n_reviews,
       first_value(id) OVER (PARTITION BY kind, spelling ORDER BY n_reviews DESC, id) AS main_id
FROM spelled QUALIFY COUNT(*) OVER (PARTITION BY kind, spelling) > 1
"""

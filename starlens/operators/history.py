"""What was known about a review's author and product before it was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.guards import require_not_null
from starlens.operators.normalize import KEY_COLUMNS

# Long enough that most keys have few spans, short enough that the reviews of a heavy one fall into many.
SPAN = 90 * 86400


def _with_totals_before(rows: DataFrame, key: str, n: str, total: str) -> DataFrame:
    """``rows`` with ``n`` and ``total``: the number and sum of ratings of that key with a smaller ts.

    Sums run over the rows within a span of time, and over the totals of earlier
    spans, so the reviews of a heavy reviewer or a best seller spread over as many
    tasks as they have spans.
    """
    spans = rows.groupBy(key, "_span").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(key, "_span", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_n", "_s")])
    within = Window.partitionBy(key, "_span").orderBy("ts")
    running = F.coalesce(F.sum("rating").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Rows with equal ts all take the sum before the first of them.
    same_ts = within.rangeBetween(Window.currentRow, Window.currentRow)
    summed = rows.withColumn(total, running).withColumns({n: F.rank().over(within) - 1, total: F.first(total).over(same_ts)})
    known = summed.join(spans, [key, "_span"])
    return known.withColumns({n: F.col(n) + F.col("_n"), total: F.col(total) + F.col("_s")}).drop("_n", "_s")


def review_features_as_of(reviews: DataFrame) -> DataFrame:
    """Every review with the number and mean rating of earlier ones by its author and of its product.

    Earlier means a smaller ``ts``, taken as it is.  Rows without ts are neither
    earlier nor later than any.  Without earlier rows the count is 0 and the mean
    null, as is ``norm_rating``, the rating minus the author's earlier mean.

    Returns product_id, user_id, rating, ts, user_n_before, user_avg_before,
    product_n_before, product_avg_before and norm_rating, one row per input row.
    """
    rows = require_not_null(reviews, KEY_COLUMNS).select("product_id", "user_id", "rating", "ts")
    out = rows.where("ts is not null").withColumn("_span", F.floor(F.col("ts") / SPAN))
    for name in ("user", "product"):
        out = _with_totals_before(out, f"{name}_id", f"{name}_n_before", f"_{name}_sum")
    out = out.unionByName(rows.where("ts is null"), allowMissingColumns=True)
    means = {f"{n}_avg_before": F.try_divide(f"_{n}_sum", f"{n}_n_before") for n in ("user", "product")}
    counts = {f"{n}_n_before": F.coalesce(f"{n}_n_before", F.lit(0)).cast("long") for n in ("user", "product")}
    known = out.withColumns(means).withColumns(counts)
    return known.select(
        "product_id", "user_id", "rating", "ts", "user_n_before", "user_avg_before", "product_n_before", "product_avg_before",
        (F.col("rating") - F.col("user_avg_before")).alias("norm_rating"),
    )


# Reference SQL (DuckDB) over a ``reviews`` view, used by the tests.
REVIEW_FEATURES_AS_OF_SQL = """
WITH known AS (
  SELECT *, COUNT(ts) OVER u AS un, AVG(rating) OVER u AS ua, COUNT(ts) OVER p AS pn, AVG(rating) OVER p AS pa
  FROM reviews WHERE ts IS NOT NULL
  WINDOW u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         p AS (PARTITION BY product_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT product_id, user_id, rating, ts, un AS user_n_before, ua AS user_avg_before, pn AS product_n_before,
       pa AS product_avg_before, rating - ua AS norm_rating
FROM known
UNION ALL
SELECT product_id, user_id, rating, ts, 0, NULL, 0, NULL, NULL FROM reviews WHERE ts IS NULL
"""

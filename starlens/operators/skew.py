"""Per-key aggregates attached to every row, balanced under heavy key skew.

``with_group_aggregates(df, keys, aggs)`` returns every row of ``df`` with
aggregates of its key group -- what ``agg.over(Window.partitionBy(keys))``
computes -- without ever putting one group in one task.  A window would send
all rows of a key to a single task, so a reviewer who wrote a third of all
reviews would put a third of the table through one task.  Here:

* the aggregates are one ``groupBy``, combined map-side, so a hot key costs
  one partial row per task;
* hot keys -- those holding at least ``hot_fraction`` of all rows -- number at
  most ``1 / hot_fraction`` by construction, so their aggregate rows have a
  proven size bound and are broadcast; their rows never shuffle;
* every other key holds fewer than ``hot_fraction`` of the rows, so the
  shuffle join over those rows has no task larger than that share (adaptive
  execution can still split a skewed partition further).

The aggregates are packed into one struct so that every use of the aggregate
in the plan is the same subtree and Spark computes it once.  The threshold is
a scalar subquery (the row count), so the split is a single lazy plan and
only one number passes through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with at least this share of the rows are broadcast: at most 100,000
# of them, a few megabytes, while no shuffled key exceeds 0.001% of the rows.
DEFAULT_HOT_FRACTION = 1e-5

_GROUP = "_group"
_WEIGHT = "_rows"


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    hot_fraction: float = DEFAULT_HOT_FRACTION,
) -> DataFrame:
    """Every row of ``df`` plus one column per entry of ``aggs``, computed over
    the rows sharing its ``keys``.  Output columns: those of ``df``, then the
    aggregate names in order.  Null keys form no group and their rows are
    dropped, as in an inner join.
    """
    if not 0 < hot_fraction <= 1:
        raise ValueError("hot_fraction must lie in (0, 1]")
    keys = list(keys)
    names = list(aggs)
    packed = F.struct(F.count(F.lit(1)).alias(_WEIGHT), *[aggs[n].alias(n) for n in names])
    groups = df.groupBy(*keys).agg(packed.alias(_GROUP))
    # The group weights sum to the row count, which a plain count computes
    # without the grouping shuffle.
    total = df.agg(F.count(F.lit(1))).scalar()
    is_hot = F.col(f"{_GROUP}.{_WEIGHT}") >= total * F.lit(hot_fraction)
    hot = F.broadcast(groups.where(is_hot))
    cold = groups.where(~is_hot)
    hot_rows = df.join(hot, keys, "inner")
    cold_rows = df.join(hot, keys, "left_anti").join(cold, keys, "inner")
    joined = hot_rows.unionByName(cold_rows)
    return joined.select(*df.columns, *[F.col(f"{_GROUP}.{n}").alias(n) for n in names])


def hot_keys(df: DataFrame, keys: Sequence[str], hot_fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """The keys holding at least ``hot_fraction`` of ``df``'s rows: at most
    ``1 / hot_fraction`` of them."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_WEIGHT))
    total = counts.agg(F.sum(_WEIGHT)).scalar()
    return counts.where(F.col(_WEIGHT) >= total * F.lit(hot_fraction)).select(*keys)


def skew_split_join(
    big: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None = None,
    hot_fraction: float = DEFAULT_HOT_FRACTION,
) -> DataFrame:
    """Inner equi-join of ``big`` to ``side``, which has at most one row per key.

    ``hot`` lists the heavy keys of ``big`` (default: :func:`hot_keys`); it
    has a proven size bound, so it and the matching ``side`` rows are
    broadcast and the heavy keys' rows of ``big`` join without a shuffle.
    The remaining rows take an ordinary shuffle join.
    """
    keys = list(keys)
    if hot is None:
        hot = hot_keys(big, keys, hot_fraction)
    hot = F.broadcast(hot)
    hot_side = F.broadcast(side.join(hot, keys, "left_semi"))
    hot_rows = big.join(hot_side, keys, "inner")
    cold_rows = big.join(hot, keys, "left_anti").join(side, keys, "inner")
    return hot_rows.unionByName(cold_rows)


def skew_split_anti_join(
    big: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    hot_fraction: float = DEFAULT_HOT_FRACTION,
) -> DataFrame:
    """Rows of ``big`` whose ``keys`` do not occur in ``keys_df`` (a left anti join).

    Rows of ``big``'s heavy keys (at most ``1 / hot_fraction`` of them) are
    checked map-side against the broadcast heavy keys found in ``keys_df``;
    only the other rows take the shuffle anti join.  Null keys never match,
    so their rows are always kept.
    """
    keys = list(keys)
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    # Rows with a null key are kept as they are; a shuffle would send them all
    # to the one partition of the null hash.
    with_null = big.where(any_null)
    keyed = big.where(~any_null)
    hot = F.broadcast(hot_keys(keyed, keys, hot_fraction))
    hot_matched = F.broadcast(keys_df.select(*keys).join(hot, keys, "left_semi").distinct())
    hot_kept = keyed.join(hot, keys, "left_semi").join(hot_matched, keys, "left_anti")
    cold_kept = keyed.join(hot, keys, "left_anti").join(keys_df.select(*keys), keys, "left_anti")
    return hot_kept.unionByName(cold_kept).unionByName(with_null)

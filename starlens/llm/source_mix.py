"""Mixing sources to target weights by Sainte-Lague apportionment.

The words to take are dealt out in equal blocks.  Each block goes to the source
with the highest quotient target / (2 k + 1), k being the blocks it already has,
and within a source to its shards in the same way.  A shard then takes its quota
from its own documents in a seeded order, from the start again where the quota is
larger than the shard.  Sources are cut into shards of bounded size, so a source
with a third of all words is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.common import numbered, stored, words


def apportioned(parties: DataFrame, order: list[str], group: str | None = None) -> DataFrame:
    """``parties`` plus ``blocks``: the Sainte-Lague share of each in the ``seats`` of its group.

    ``parties`` has ``votes`` and ``seats``; the latter is the same throughout
    a ``group``.  Equal quotients go to the first in ``order``.

    A divisor a little above votes / seats gives every party the blocks it gets
    in any case, at most one for each party too few.  Only the next
    quotients of each party are then ranked, by one sort over all groups, so
    that a group of any size is spread over many tasks.
    """
    grouped = stored(parties.withColumn("_group", F.col(group) if group else F.lit(0)), "parties")

    def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
        """``rows`` plus the columns of ``totals``, which has one row for each group."""
        return rows.join(totals.withColumnRenamed("_group", "_of"), F.col("_group").eqNullSafe(F.col("_of"))).drop("_of")

    def at(seats: Column) -> Column:
        """Blocks of a party if votes were divided by (all votes / seats) and rounded."""
        return F.when((seats > 0) & (F.col("votes") > 0), F.floor(F.col("votes") * seats / F.col("_votes") + 0.5)).otherwise(0)

    votes = grouped.groupBy("_group").agg(F.sum("votes").alias("_votes"), F.count_if(F.col("votes") > 0).alias("_n"))
    seats, slack = F.col("seats"), F.col("_n") / 2
    bounds = stored(
        with_totals(grouped, votes).withColumns({"_sure": at(seats - slack), "_most": at(seats + slack)}), "bounds"
    )
    quotients = numbered(
        bounds.where("_most > _sure")
        .withColumn("_k", F.explode(F.sequence("_sure", F.col("_most") - 1)))
        .select("_group", *order, (F.col("votes") / (2 * F.col("_k") + 1)).alias("_quotient")),
        [F.asc("_group"), F.desc("_quotient"), *[F.asc(c) for c in order]],
        "_at",
    )
    left = bounds.groupBy("_group").agg((F.first("seats") - F.sum("_sure")).alias("_left"))
    first = quotients.groupBy("_group").agg(F.min("_at").alias("_first"))
    winners = with_totals(with_totals(quotients, left), first).where(F.col("_at") - F.col("_first") < F.col("_left"))
    won = winners.groupBy(*[F.col(c).alias(f"_{c}") for c in order]).agg(F.count(F.lit(1)).alias("_won"))
    same = [bounds[c].eqNullSafe(won[f"_{c}"]) for c in order]
    return bounds.join(won, same, "left").select(
        *parties.columns, (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias("blocks")
    )


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size) plus ``target``: the words to take from each.

    Sources in code-point order, null last, have the ``weights`` in turn and
    divide ``share`` times all words by them.  No target exceeds ``most`` times
    its source's size; what is cut off goes to the others by weight.
    """
    if not share <= most:
        raise ValueError("share must not exceed most")
    ranked = numbered(sources, [F.asc_nulls_last("source")], "_at")
    weighted = stored(
        ranked.withColumn(
            "_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_at") % len(weights)).cast("int"))
        ),
        "weights",
    )
    limit = most * F.col("source_size")
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    per_weight, before = 0.0, None
    while per_weight != before:
        open_ = limit > per_weight * F.col("_weight")
        row = weighted.agg(F.sum(F.when(~open_, limit)).alias("full"), F.sum(F.when(open_, F.col("_weight"))).alias("w")).first()
        before = per_weight
        if row["w"]:
            per_weight = (share * total - (row["full"] or 0.0)) / row["w"]
    return weighted.withColumn("target", F.least(limit, per_weight * F.col("_weight"))).select(*sources.columns, "target")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 64,
    shard_words: int = 250_000,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  A null text has no words; a null source is a source of its own.
    See :func:`source_targets` for ``weights``, ``share`` and ``most``.  A
    document whose words are taken twice counts them twice.  Which documents are
    taken depends only on ``seed`` and the ids, so reruns agree.

    Returns doc_id, source, size, source_size, target (of the source) and taken,
    one row per input row.
    """
    sizes = stored(
        docs.select("doc_id", "source", F.size(words(F.coalesce("text", F.lit("")))).cast("long").alias("size")), "sizes"
    )
    # Empty documents take room in a shard too.
    room = F.sum(F.greatest("size", F.lit(1))).alias("_room")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), room), weights, share, most)
    seats = F.lit(targets.agg(F.round(F.sum("target") / block_words)).first()[0]).cast("long")
    quotas = stored(
        apportioned(targets.withColumns({"votes": F.col("target"), "seats": seats}), ["source"]).select(
            F.col("source").alias("_source"), "source_size", "_room", "target", F.col("blocks").alias("seats")
        ),
        "source-quotas",
    )
    shards = F.ceil(F.col("_room") / shard_words)
    placed = stored(
        sizes.join(quotas, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("shard", F.concat_ws("/", F.xxhash64("source"), F.pmod(F.xxhash64(F.lit(seed), "doc_id"), shards)))
        .drop("_source", "_room"),
        "placed",
    )
    by_shard = placed.groupBy("shard").agg(
        F.sum("size").alias("votes"), F.first("seats").alias("seats"), F.first("source").alias("source")
    )
    shard_quotas = apportioned(by_shard, ["shard"], "source").select(
        "shard",
        F.col("votes").alias("_size"),
        F.least(F.col("blocks") * block_words, (most * F.col("votes")).cast("long")).alias("_quota"),
    )
    order = [F.xxhash64(F.lit(seed + 1), "doc_id"), F.col("doc_id"), F.col("size")]
    end = F.sum("size").over(
        Window.partitionBy("shard").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    laid = placed.withColumn("_end", end).join(stored(shard_quotas, "shard-quotas"), "shard")
    passes = F.floor(F.try_divide("_quota", "_size"))
    rest = F.col("_quota") - passes * F.col("_size")
    partly = F.greatest(F.lit(0), F.least(F.col("_end"), rest) - (F.col("_end") - F.col("size")))
    taken = F.when(F.col("size") > 0, passes * F.col("size") + partly).otherwise(0).cast("long")
    return laid.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))

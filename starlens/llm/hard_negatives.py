"""Hard-negative mining with Kronecker-packed integer products.

Scores are exact integer inner products.  Components are biased to be non-negative,
and those of several candidates go into separate fields of one wide integer.  One
multiplication by an anchor's component then updates the scores of all of them; the
fields are wide enough for the whole sum, so the exact scores can be unpacked from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.common import stored

WORD_BITS = 64


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``anchors`` with every row of ``candidates`` (both int64).

    Raises OverflowError where a product exceeds 64 bits.
    """
    size = anchors.shape[1]
    up, over = (max(0, -int(x.min(initial=0))) for x in (anchors, candidates))
    largest = size * (int(anchors.max(initial=0)) + up) * (int(candidates.max(initial=0)) + over)
    width = max(1, largest.bit_length())
    # Components too large for a machine word are multiplied as Python's unbounded integers.
    fields, kind = (WORD_BITS // width, np.uint64) if width <= WORD_BITS else (1, object)
    biased = np.zeros((-(-len(candidates) // fields) * fields, size), kind)
    biased[: len(candidates)] = candidates.astype(kind if kind is object else np.int64) + over
    shifts = np.array([k * width for k in range(fields)], kind)
    packed = sum(biased[k::fields] << shifts[k] for k in range(fields))
    wide = (anchors.astype(kind if kind is object else np.int64) + up).astype(kind) @ packed.T
    mask = kind((1 << width) - 1) if kind is np.uint64 else (1 << width) - 1
    scores = (wide[:, :, None] >> shifts & mask).reshape(len(anchors), -1)[:, : len(candidates)]
    exact = object if kind is object else np.int64
    sums = [x.astype(exact).sum(axis=1) for x in (anchors, candidates)]
    bias = over * sums[0][:, None] + up * sums[1][None, :] + size * up * over
    return (scores.astype(exact) - bias).astype(np.int64)


def _matrix(rows: pa.Table, size: int) -> np.ndarray:
    """Column ``components`` as a matrix of ``size`` columns; shorter vectors end in zeros."""
    lists = rows["components"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    if (lengths == size).all():
        return lists.flatten().to_numpy().reshape(-1, size)
    out = np.zeros((len(lists), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _scored(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor: its row, and ids, labels and scores of all candidates by falling score, then id."""
    candidates = candidates.sort_by("vec_id")
    size = max([0, *(max(t["components"].combine_chunks().value_lengths().to_numpy(), default=0) for t in (anchors, candidates))])
    ids, labels, matrix = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy(), _matrix(candidates, size)
    for at in range(0, len(anchors), 64):
        part = anchors.slice(at, 64)
        products = packed_products(_matrix(part, size), matrix)
        for anchor, scores in zip(part.drop(["components"]).to_pylist(), products, strict=True):
            order = np.argsort(-scores, kind="stable")
            yield anchor, ids[order], labels[order], scores[order]


def _positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        for anchor, ids, labels, scores in _scored(anchors, candidates):
            at = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))[:count]
            found += zip([anchor["vec_id"]] * len(at), ids[at].tolist(), scores[at].tolist(), strict=True)
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return best


def _negatives(count: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        for anchor, ids, labels, scores in _scored(anchors, candidates):
            other = labels != anchor["label"]
            ids, scores = ids[other], scores[other]
            for positive in anchor["positives"]:
                score = positive["positive_score"]
                least, most = -(-low * score // 100), high * score // 100
                start = np.searchsorted(-scores, -most)
                at = start + np.flatnonzero(scores[start : start + count] >= least)
                one = (anchor["vec_id"], positive["positive_id"], score)
                found += [(*one, *x) for x in zip(ids[at].tolist(), scores[at].tolist(), strict=True)]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return best


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _by_cell(anchors: DataFrame, vectors: DataFrame, blocks: tuple[int, int], search: Callable, schema: str) -> DataFrame:
    """``search`` applied to every pair of a block of ``anchors`` and a block of ``vectors``."""

    def cells(rows: DataFrame, own: int, other: int, place: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        cell = place.format(own="_own", other="_other", n=blocks[1])
        # Renamed to the same names, so that the two sides' columns are told apart.
        spread = rows.toDF(*rows.columns).withColumns({"_own": block, "_other": F.explode(F.sequence(F.lit(0), F.lit(other - 1)))})
        return spread.withColumn("cell", F.expr(cell)).drop("_own", "_other").repartition(blocks[0] * blocks[1], "cell")

    left = cells(anchors, blocks[0], blocks[1], "{own} * {n} + {other}").groupBy("cell")
    right = cells(vectors, blocks[1], blocks[0], "{other} * {n} + {own}").groupBy("cell")
    return left.cogroup(right).applyInArrow(search, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    block: int = 8192,
) -> DataFrame:
    """The best-scored rows of other labels that an anchor could mistake for its positives.

    ``vectors`` has vec_id and label (integers), components (array<bigint>) and
    is_anchor; other columns are ignored.  Rows with a null vec_id, label,
    vector or component take no part.  A vec_id names one vector: of rows that
    share it, the least by label, then components, counts.  A missing last
    component counts as 0.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest inner product.  A negative has another label and a score from
    ``low`` to ``high`` percent of the positive's.  Higher scores come first,
    ties by vec_id.  An anchor without positives or negatives has no rows.

    Every anchor is compared with every row, in blocks of at most about
    ``block`` rows a side, each pair of blocks in a task of its own.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.
    """
    usable = vectors.where(
        "vec_id is not null and label is not null and components is not null and not exists(components, x -> x is null)"
    )
    one = F.min(F.struct(F.col("label").cast("bigint").alias("label"), "components", "is_anchor")).alias("row")
    rows = stored(usable.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(one).select("vec_id", "row.*"), "vectors")
    anchors, others = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    n_anchors, n_rows = rows.agg(F.count_if("is_anchor"), F.count(F.lit(1))).first()
    blocks = (max(1, -(-n_anchors // block)), max(1, -(-n_rows // block)))

    near = _by_cell(anchors, others, blocks, _positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (
        near.withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= positives)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    found = _by_cell(
        anchors.join(stored(chosen, "positives"), "vec_id"),
        others,
        blocks,
        _negatives(negatives, low, high),
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )

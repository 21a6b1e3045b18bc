"""MinHash near-duplicates with an LSH forest.

Each tree of the forest orders the documents by a signature of its own: the least hash
of their shingles under several hash functions, one after another.  Similar documents
share long prefixes and so stand together in some order.  Where a prefix is shared by
many, the next hash parts them further: every region of an order is as deep as it needs
to be.  Candidates found there are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_128_digest, xxh64_intdigest

from starlens.llm.common import stored
from starlens.llm.components import connected_components
from starlens.llm.repeats import window_hashes
from starlens.operators.skew import DEFAULT_HOT_FRACTION

# Two documents of similarity 0.85 share four hashes in one of 16 trees with
# probability 1 - 8e-6, and six with probability 1 - 6e-4.
TREES, LEAST_DEPTH, DEPTH = 16, 4, 6
HASHES = TREES * DEPTH
FACTORS = np.random.default_rng(7).integers(1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, width: int = 3) -> np.ndarray:
    """Hashes of the distinct ``width``-word shingles of UTF-8 ``text``, sorted; A-Z are lower-cased."""
    words = (text or b"").lower().split()
    if len(words) < width:
        return np.array([xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    return np.unique(window_hashes(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), width))


def signature(shingles: np.ndarray) -> bytes:
    """One byte for each hash function: the last of its least value over ``shingles``."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, np.multiply.outer(shingles[at : at + 4096], FACTORS).min(axis=0))
    least ^= least >> np.uint64(31)
    return (least * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.uint8).tobytes()


def least_matches(similarity: float, deviations: float = 4.2) -> int:
    """How many of the hashes two documents of this similarity share at least, but for one pair in 70,000."""
    return int(HASHES * similarity - deviations * np.sqrt(HASHES * similarity * (1 - similarity)))


def linked_groups(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each element's group, where ``linked(i, others)`` tells which others i is linked with.

    Elements already reached are not compared with each other.
    """
    roots, left = np.arange(size), np.arange(size)
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = linked(reached.pop(), left)
            roots[left[near]] = root
            reached += left[near].tolist()
            left = left[~near]
    return roots


def runs(batches: Iterator[pa.RecordBatch], key: str, shift: int = 0) -> Iterator[pa.Table]:
    """Every two or more rows with equal ``key`` (but for the last ``shift`` bits), from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch[key].to_numpy() >> shift
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1)).tolist()
        for at, end in zip(starts, [*starts[1:], len(keys)], strict=True):
            if keys[at] != last:
                if sum(map(len, held)) > 1:
                    yield pa.Table.from_batches(held)
                held, last = [], keys[at]
            held.append(batch.slice(at, end - at))
    if sum(map(len, held)) > 1:
        yield pa.Table.from_batches(held)


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` (key, text, any others) with n_shingles, set_id (equal for equal sets) and signature for the text."""
    schema = T.StructType([f for f in docs.schema if f.name != "text"] + T.StructType.fromDDL("n_shingles bigint, set_id binary, signature binary").fields)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch["text"]]
            new = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
            ]
            kept = [batch[f.name] for f in schema[:-3]]
            yield pa.RecordBatch.from_arrays([*kept, *new], schema=to_arrow_schema(schema))

    return docs.mapInArrow(work, schema)


def _leaves(sets: DataFrame) -> DataFrame:
    """A row for each set and tree: place (the tree, then the set's hashes in it), set_id and signature."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                hashes = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, TREES, DEPTH)
                places = np.broadcast_to(np.arange(TREES), (len(batch), TREES)).copy()
                for k in range(DEPTH):
                    places = places << 8 | hashes[:, :, k]
                rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), TREES)))
                yield pa.RecordBatch.from_arrays([pa.array(places.ravel()), *rows.columns], ["place", "set_id", "signature"])

    return sets.select("set_id", "signature").mapInArrow(work, "place bigint, set_id binary, signature binary")


def candidate_links(sets: DataFrame, similarity: float, crowded: int = 512) -> DataFrame:
    """Links (a, b) that connect all sets likely to have the ``similarity``, without naming every pair.

    ``sets`` has distinct set_id and their signature.  A region is a run of
    places with a common prefix.  It is ``LEAST_DEPTH`` hashes deep, or deeper
    where more than ``crowded`` sets share them; sets that share all are linked
    without a look at the rest of their signatures.
    """
    least = least_matches(similarity)

    def connected(region: pa.Table, depth: int) -> Iterator[tuple[bytes, bytes]]:
        ids = region["set_id"].to_pylist()
        if len(ids) > crowded and depth < DEPTH:
            for deeper in runs(region.to_batches(), "place", 8 * (DEPTH - depth - 1)):
                yield from connected(deeper, depth + 1)
            return
        if len(ids) > crowded:
            roots = np.zeros(len(ids), int)
        else:
            hashes = np.frombuffer(b"".join(region["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
            roots = linked_groups(len(ids), lambda i, others: (hashes[others] == hashes[i]).sum(axis=1) >= least)
        yield from ((ids[i], ids[r]) for i, r in enumerate(roots.tolist()) if i != r)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in runs(batches, "place", 8 * (DEPTH - LEAST_DEPTH)):
            if found := list(connected(region, LEAST_DEPTH)):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found, strict=True)], ["a", "b"])

    leaves = _leaves(sets)
    # At most 1 / DEFAULT_HOT_FRACTION regions hold that share of all leaves, so they can be broadcast.
    hot_size = F.greatest(F.lit(crowded), F.lit(TREES * DEFAULT_HOT_FRACTION) * sets.agg(F.count(F.lit(1))).scalar())

    def hot(depth: int) -> DataFrame:
        region = F.shiftright("place", 8 * (DEPTH - depth)).alias(f"_region{depth}")
        counts = leaves.groupBy(region).agg(F.count(F.lit(1)).alias("_n"), F.min("set_id").alias("_first"))
        return F.broadcast(counts.where(F.col("_n") > hot_size).drop("_n"))

    whole = leaves.join(hot(DEPTH), F.col("place") == F.col(f"_region{DEPTH}")).select(
        F.col("set_id").alias("a"), F.col("_first").alias("b")
    )
    region = F.shiftright("place", 8 * (DEPTH - LEAST_DEPTH))
    compared = (
        leaves.join(hot(DEPTH), F.col("place") == F.col(f"_region{DEPTH}"), "left_anti")
        .join(hot(LEAST_DEPTH), region == F.col(f"_region{LEAST_DEPTH}"), "left")
        .withColumn("_dealt", F.when(F.col("_first").isNull(), region).otherwise(F.col("place")))
        .repartition("_dealt")
        .sortWithinPartitions("place")
        .select("place", "set_id", "signature")
        .mapInArrow(work, "a binary, b binary")
    )
    return whole.where("a != b").unionByName(compared).distinct()


def verified_links(cells: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets of a cell with 100 * intersection >= percent * union.

    ``cells`` has cell, set_id and shingles (sorted).  A cell's sets meet in one task.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, "cell"):
            ids = cell["set_id"].to_pylist()
            sets = [s.values.to_numpy() for s in cell["shingles"]]
            sizes = np.array([len(s) for s in sets])

            def linked(i: int, others: np.ndarray, sets: list = sets, sizes: np.ndarray = sizes) -> np.ndarray:
                large, small = np.maximum(sizes[others], sizes[i]), np.minimum(sizes[others], sizes[i])
                near = 100 * small >= percent * large
                for k in np.flatnonzero(near).tolist():
                    common = len(np.intersect1d(sets[i], sets[others[k]], assume_unique=True))
                    near[k] = 100 * common >= percent * (large[k] + small[k] - common)
                return near

            roots = linked_groups(len(ids), linked).tolist()
            found = [(ids[i], ids[r]) for i, r in enumerate(roots) if ids[i] != ids[r]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found, strict=True)], ["a", "b"])

    return cells.select("cell", "set_id", "shingles").repartition("cell").sortWithinPartitions("cell").mapInArrow(work, "a binary, b binary")


def _group_links(members: DataFrame, percent: int, part: int, pivots: int = 4) -> DataFrame:
    """Links that connect all similar sets in each group of ``members`` (component, set_id, shingles).

    Groups of over ``part`` sets are cut into parts, with a few pivots in all of
    them.  Most of a group then hangs together; what is apart from its largest piece
    is compared with the whole group.
    """
    counts = members.groupBy(F.col("component").alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    sized = members.join(stored(counts.where(F.col("_n") > part), "large-groups"), F.col("component") == F.col("_group"), "left")
    parts = F.ceil(F.coalesce("_n", F.lit(1)) / part)
    own = F.pmod(F.xxhash64("set_id"), parts)
    pivot = F.pmod(F.xxhash64(F.lit("pivot"), "set_id"), F.coalesce("_n", F.lit(1))) < pivots
    everywhere = F.sequence(F.lit(0), parts - 1)
    cells = sized.withColumn("_part", F.explode(F.when(pivot, everywhere).otherwise(F.array(own))))
    links = stored(verified_links(cells.withColumn("cell", F.xxhash64("component", "_part")), percent), "links")

    large = sized.where("_n is not null")
    pieces = large.select("_group", "set_id").join(connected_components(links), F.col("set_id") == F.col("node"), "left").select(
        "_group", F.col("set_id").alias("_set"), F.coalesce("component", "set_id").alias("_piece")
    )
    pieces = stored(pieces, "pieces")
    by_size = pieces.groupBy("_group", "_piece").agg(F.count(F.lit(1)).alias("_size"))
    largest = by_size.groupBy("_group").agg(F.max_by("_piece", F.struct("_size", "_piece")).alias("_largest"), F.sum("_size").alias("_all"), F.max("_size").alias("_most"))
    open_groups = stored(largest.where("_all > _most").withColumn("_chunks", F.ceil((F.col("_all") - F.col("_most")) / part)), "open-groups")
    if open_groups.isEmpty():
        return links
    apart = pieces.join(open_groups, "_group").where("_piece != _largest").select("_set")
    chunks = F.sequence(F.lit(0), F.col("_chunks") - 1)
    rows = large.join(open_groups.drop("_all", "_most", "_largest"), "_group")
    whole = rows.withColumns({"_part": own, "_chunk": F.explode(chunks)})
    rest = rows.join(apart, F.col("set_id") == F.col("_set")).drop("_set").withColumns(
        {"_part": F.explode(everywhere), "_chunk": F.pmod(F.xxhash64(F.lit("chunk"), "set_id"), F.col("_chunks"))}
    )
    cells = whole.unionByName(rest).withColumn("cell", F.xxhash64("component", "_part", "_chunk"))
    return links.unionByName(verified_links(cells, percent))


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 3, part: int = 128) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are alike, directly or over others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two sets
    are linked when 100 * intersection >= ``percent`` * union; every link is
    confirmed on the full sets.  Candidates come from :func:`candidate_links`,
    which misses a pair at the threshold with a chance of about 1 in 10,000.  A text
    with fewer words is one shingle; a null text or one without words has
    none and is linked with nothing.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group,
    null ids aside) and kept (whether the row has that id), one row per input row.
    """
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")).alias("_key")
    rows = docs.select("doc_id", key, F.col("text").cast("binary").alias("text"))
    sketches = stored(_sketched(rows, width), "sketches")
    sets = stored(
        sketches.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.min("_key").alias("_source"), F.min("signature").alias("signature")),
        "sets",
    )
    groups = connected_components(candidate_links(sets, percent / 100))
    wanted = groups.join(sets, F.col("node") == F.col("set_id")).select("_source", "component", F.col("set_id").alias("_set"))
    # Texts can't be broadcast, so the join is by sorting at any size.
    texts = rows.select("_key", "text").join(stored(wanted, "wanted").hint("merge"), F.col("_key") == F.col("_source"))
    members = stored(_with_shingles(texts.select("component", "_set", "text"), width), "members")
    linked = connected_components(_group_links(members, percent, part))

    known = linked.join(sets.select("set_id", "first_id"), F.col("node") == F.col("set_id"))
    least = stored(known.groupBy("component").agg(F.min("first_id").alias("least_id")), "components")
    ids = stored(
        sets.join(linked.join(least, "component"), F.col("set_id") == F.col("node"), "left").select(
            F.col("set_id").alias("_set"), F.coalesce("least_id", "first_id").alias("component_id")
        ),
        "set-components",
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(ids, F.col("set_id") == F.col("_set"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """component, set_id and shingles of the ``texts`` (component, _set, text) that have the set ``_set``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch["text"]]
            same = [i for i, s in enumerate(sets) if xxh3_128_digest(s.tobytes()) == batch["_set"][i].as_py()]
            kept = batch.take(pa.array(same, pa.int64()))
            shingles = pa.array([sets[i].view(np.int64) for i in same], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([kept["component"], kept["_set"], shingles], ["component", "set_id", "shingles"])

    return texts.mapInArrow(work, "component binary, set_id binary, shingles array<bigint>")

"""SimHash near-duplicates by bit-sliced comparison.

Fingerprints within ``radius`` bits of each other agree on whole parts of their
bits, so each is put in one bucket for every choice of parts.  Within a bucket the
fingerprints are stored as 64 bit planes: one machine word holds the same bit of
64 fingerprints.  XOR with a query bit and a carry-save counter then update 64
distances at once, and words whose distances all exceed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starlens.llm.common import stored
from starlens.llm.components import connected_components

BITS = 64
ALL = np.uint64(2**64 - 1)
CELLS = 1 << 14


def fingerprint(text: bytes, width: int = 4) -> int:
    """The SimHash of UTF-8 ``text``: each bit is the majority among its shingles' hashes."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(min(width, len(words)))), strict=False)
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), 42) for s in shingles), "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """doc_id and ``fingerprint`` (bigint) of every row; 0 for texts that are null or have no word."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), width) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(hashed, f"doc_id {kind}, fingerprint bigint")


def part_masks(radius: int, agreed: int = 2) -> list[int]:
    """Bit masks of every choice of ``agreed`` among ``radius + agreed`` parts of the 64 bits.

    ``radius`` differing bits leave at least ``agreed`` parts untouched, so two
    fingerprints within the radius are equal under at least one mask.
    """
    edges = np.linspace(0, BITS, radius + agreed + 1).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(c) for c in combinations(parts, agreed)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def parts_to_agree(fingerprints: int, radius: int) -> int:
    """How many parts must agree for buckets of about 64 among evenly spread ``fingerprints``, 2 at least.

    More parts mean smaller buckets but more of them for each fingerprint; the
    links found are the same.
    """
    agreed = 2
    while fingerprints >> (BITS * agreed // (radius + agreed)) > 64:
        agreed += 1
    return agreed


def near_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs i < j < ends[i] of ``prints`` (uint64) that differ in at most ``radius`` bits, in blocks."""
    n = len(prints)
    lanes = np.zeros(-(-n // 64) * 64, np.uint64)
    lanes[:n] = prints
    planes = np.stack(
        [np.packbits((lanes >> np.uint64(b)).astype(np.uint8) & 1, bitorder="little").view("<u8") for b in range(BITS)]
    )
    # A cell compares one query with the 64 fingerprints of one word.
    first = (np.arange(n) + 1) // 64
    cells = np.where(ends > np.arange(n) + 1, (ends - 1) // 64 - first + 1, 0)
    total = np.concatenate([[0], np.cumsum(cells)])
    counter_bits = (radius + 1).bit_length()
    # A counter that starts here overflows at radius + 1.
    start = (1 << counter_bits) - 1 - radius
    for at in range(0, int(total[-1]), CELLS):
        cell = np.arange(at, min(at + CELLS, total[-1]))
        query = np.searchsorted(total, cell, side="right") - 1
        word = first[query] + cell - total[query]
        low = np.maximum(query + 1 - 64 * word, 0).astype(np.uint64)
        high = np.minimum(ends[query] - 64 * word, 64).astype(np.uint64)
        alive = (ALL << low) & (ALL >> (np.uint64(64) - high))
        counter = [np.full(len(cell), ALL if start >> k & 1 else 0, np.uint64) for k in range(counter_bits)]
        for b in range(BITS):
            carry = planes[b][word] ^ (np.uint64(0) - (prints[query] >> np.uint64(b) & np.uint64(1)))
            for k in range(counter_bits):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            alive &= ~carry
            if b % 8 == 7:
                keep = alive != 0
                query, word, alive, *counter = (x[keep] for x in (query, word, alive, *counter))
                if not len(query):
                    break
        bits = np.unpackbits(alive.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        row, lane = np.nonzero(bits)
        if len(row):
            yield query[row], 64 * word[row] + lane


def joined(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (each element's least member so far) after linking a[i] with b[i]."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return roots
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _bucket_links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(prints: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
            ends = np.searchsorted(buckets, buckets, side="right")
            roots = np.arange(len(prints))
            for a, b in near_pairs(prints.view(np.uint64), ends, radius):
                roots = joined(roots, a, b)
            linked = roots != np.arange(len(prints))
            return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[roots[linked]])], ["a", "b"])

        prints, buckets = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
            buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
            cut = np.searchsorted(buckets, buckets[-1]) if len(buckets) else 0  # the last bucket may go on
            if cut:
                yield compared(prints[:cut], buckets[:cut])
                prints, buckets = prints[cut:], buckets[cut:]
        if len(prints):
            yield compared(prints, buckets)

    return links


def fingerprint_links(distinct: DataFrame, radius: int, agreed: int | None = None, block: int = 4096) -> DataFrame:
    """Links (a, b) that connect all of ``distinct``'s fingerprints within ``radius`` bits of each other.

    Fingerprints meet in a bucket where ``agreed`` parts of them are equal; by
    default that number grows with the table, so that buckets don't.

    A bucket gives a star for each of its groups, not all its pairs.  Buckets of
    over ``block`` fingerprints are cut into parts, and every two parts are
    compared in a task of their own.
    """
    agreed = agreed or parts_to_agree(distinct.count(), radius)
    keys = [F.xxhash64(F.lit(m), F.col("fingerprint").bitwiseAND(F.lit(m))) for m in part_masks(radius, agreed)]
    buckets = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    counts = buckets.groupBy(F.col("bucket").alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    large = stored(counts.where(F.col("_n") > block), "large-buckets")
    parts = F.ceil(F.coalesce("_n", F.lit(1)) / block)
    cut = (
        buckets.join(large, F.col("bucket") == F.col("_bucket"), "left")
        .withColumns({"_part": F.pmod(F.xxhash64("fingerprint"), parts), "_other": F.explode(F.sequence(F.lit(0), parts - 1))})
        .select(
            "fingerprint",
            F.xxhash64("bucket", F.least("_part", "_other"), F.greatest("_part", "_other")).alias("bucket"),
        )
    )
    return (
        cut.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_bucket_links(radius), "a bigint, b bigint")
        .distinct()
    )


def simhash_groups(docs: DataFrame, radius: int = 4, width: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two
    fingerprints are linked when at most ``radius`` bits differ.  Texts without a
    word have fingerprint 0 and are linked like any other.  Texts with fewer
    than ``width`` words are one shingle.

    Returns doc_id, fingerprint (bigint) and component_id, the smallest doc_id
    of the group (null ids aside), one row per input row.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    nodes = connected_components(fingerprint_links(distinct, radius))
    linked = nodes.join(distinct, F.col("node") == F.col("fingerprint"))
    least = stored(linked.groupBy("component").agg(F.min("first_id").alias("least_id")), "components")
    groups = stored(
        distinct.join(nodes.join(least, "component"), F.col("node") == F.col("fingerprint"), "left").select(
            F.col("fingerprint").alias("_fingerprint"), F.coalesce("least_id", "first_id").alias("component_id")
        ),
        "fingerprint-groups",
    )
    return prints.join(groups, F.col("fingerprint") == F.col("_fingerprint")).drop("_fingerprint")

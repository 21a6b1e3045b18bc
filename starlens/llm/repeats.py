"""Removal of repeated passages by level-wise doubling.

A window of ``window`` words can only repeat if the shorter windows in it do.  So
windows of about a quarter of its length are counted first, those that repeat are
extended to twice that length, and so on up to the full length; only documents and
places that survive one level enter the next.  At the shorter lengths one window
stands for its neighbourhood: the one with the least hash, which is the same
wherever the full window occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starlens.llm.common import stored, words


def level_lengths(window: int, levels: int = 3) -> list[int]:
    """Lengths up to ``window``, each at most twice the one before."""
    out = [window]
    while len(out) < levels and out[0] > 1:
        out.insert(0, -(-out[0] // 2))
    return out


def sliding(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``combine`` over every ``width`` neighbours, by doubling; for idempotent functions."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = combine(values[:-step], values[step:])
        done += step
    return values


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, from those of half the length."""
    return sliding(_mixed, words, length)


class Level:
    """Hashes of one document's windows at one level."""

    def __init__(self, words: list[bytes], length: int, window: int):
        hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        self.reach = window - length + 1
        self.inner = window_hashes(hashes, length)
        #: For each full window, the least hash of the shorter ones in it.
        self.least = sliding(np.minimum, self.inner, self.reach)

    def chosen(self, alive: np.ndarray) -> np.ndarray:
        """The hash of every short window that stands for a full window in ``alive``, once for each place."""
        edge = np.zeros(self.reach - 1, np.uint64)
        over = sliding(np.maximum, np.concatenate([edge, np.where(alive, self.least, 0), edge]), self.reach)
        return self.inner[over == self.inner]


def _alive(words: list[bytes], hits: pa.Scalar | None, length: int | None, window: int) -> np.ndarray:
    """Which full windows' short ones were found to repeat at the level before."""
    if length is None:
        return np.ones(len(words) - window + 1, bool)
    return np.isin(Level(words, length, window).least, hits.values.to_numpy().view(np.uint64))


def _hashes(texts: DataFrame, length: int, before: int | None, window: int) -> DataFrame:
    """(doc, hash) of the windows to count at this level."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, found = [], []
            for i, text in enumerate(batch["text"]):
                words = text.as_py().split()
                if len(words) >= window:
                    alive = _alive(words, batch["hits"][i] if before else None, before, window)
                    found.append(Level(words, length, window).chosen(alive))
                    docs.append(i)
            if docs:
                rows = np.repeat(docs, [len(f) for f in found])
                values = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(rows)), values], ["doc", "hash"])

    return texts.mapInArrow(hashed, "doc bigint, hash bigint")


def covered(words: list[bytes], hits: pa.Scalar, window: int) -> np.ndarray:
    """Which words stand in a window whose hash is among ``hits``."""
    starts = np.flatnonzero(_alive(words, hits, window, window))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word in a ``window``-word sequence that also starts elsewhere.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  All
    places of a sequence count, those in the same document and in repeated rows
    included, and all are removed.  Words are compared unchanged.  Texts that
    are null or shorter than a window lose nothing.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the words left, joined by
    one space) and kept_text (those words; null where nothing was removed), one row
    per input row.
    """
    text = F.coalesce("text", F.lit(""))
    # Equal keys of different texts would do no harm: they share lists of repeated hashes.
    texts, before = docs.select(F.xxhash64("doc_id", text).alias("doc"), text.cast("binary").alias("text")), None
    for length in level_lengths(window):
        rows = _hashes(texts, length, before, window)
        repeated = stored(rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated")
        hits = stored(
            rows.join(repeated, "hash", "left_semi").groupBy("doc").agg(F.collect_set("hash").alias("hits")), "hits"
        )
        before = length
        if length < window:
            texts = stored(texts.select("doc", "text").join(hits, "doc"), "candidates")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, found in zip(batch["text"], batch["hits"], strict=True):
                words = text.as_py().split()
                gone = covered(words, found, window).tolist()
                removed.append(sum(gone))
                kept.append(b" ".join(w for w, g in zip(words, gone, strict=True) if not g))
            columns = [batch["doc"], pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n_removed", "kept_text"])

    # Only documents that lose words are cleaned; the others keep all words they have.
    changed = (
        texts.select("doc", "text")
        .join(hits, "doc")
        .mapInArrow(cleaned, "doc bigint, n_removed bigint, kept_text string")
        .withColumn("kept_sha256", F.sha2("kept_text", 256))
        .dropDuplicates(["doc"])
    )
    every = docs.select("doc_id", F.xxhash64("doc_id", text).alias("doc"), words(text).alias("words")).select(
        "doc_id", "doc", F.size("words").cast("long").alias("n_words"), F.sha2(F.array_join("words", " "), 256).alias("all_sha256")
    )
    return every.join(changed, "doc", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256"),
        "kept_text",
    )

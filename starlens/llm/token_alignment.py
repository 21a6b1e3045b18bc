"""Alignment of two tokenizers over a corpus, with inverted pair bitmaps.

Two tokens are linked where their bytes overlap in a text.  For every pair of ids the
corpus is indexed by bitmaps: documents are dealt into blocks, and for each pair and
block one bitmap holds the documents with an odd number of links, the next those whose
number has the second binary digit, and so on.  OR-merged and counted they give the
documents of a pair; weighted by digit they give its links.  Read as postings, the same
bitmaps carry a pair's corpus-wide count back to the documents.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starlens.llm.common import stored
from starlens.llm.tokens import SPACE

# Neither tokenizer joins what stands before white space with it, save for carriage returns.
SEGMENT = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:\r[{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
BLOCK_DOCS, BLOCK_LINKS = 1 << 14, 1 << 22


def byte_alphabet() -> dict[str, int]:
    """The byte for which each character of a byte-level vocabulary stands.

    Printable Latin-1 bytes stand for themselves, and the others in order for
    the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class SegmentAligner:
    """The tokens, groups and links of text segments under both tokenizers, each worked out once."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_level_path)
        self.first.encode_special_tokens = True
        alphabet = byte_alphabet()
        self.first_bytes = {
            i: bytes(alphabet[c] for c in token) for token, i in self.first.get_vocab(with_added_tokens=False).items()
        }
        self.second = SentencePieceProcessor(model_file=pieces_path)
        named = re.compile("<0x([0-9A-F]{2})>")
        self.second_bytes = [
            bytes.fromhex(m[1]) if (m := named.fullmatch(p)) else p.replace("▁", " ").encode()
            for p in map(self.second.id_to_piece, range(self.second.get_piece_size()))
        ]
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        #: By segment: tokens of either kind, groups, links (no tokens: the bytes differ), then where its links end.
        self.sizes = array("q", [0] * 5)
        self.links = array("q")
        self.held = 0

    def learn(self, segments: set[str]) -> None:
        """Work out all segments not known yet."""
        new = [s for s in segments if s not in self.numbers]
        firsts = self.first.encode_batch_fast(new, add_special_tokens=False)
        # The letter takes the place of the start of a text, where this tokenizer adds a space.
        seconds = self.second.encode(["a" + s for s in new], num_threads=1)
        for segment, a, b in zip(new, firsts, seconds, strict=True):
            text, counts = self._aligned(segment.encode(), a.ids, b[1:])
            self.groups.append(text)
            self.sizes.extend((*counts, len(self.links)))
            self.numbers[segment] = len(self.groups)
            self.held += len(segment) + len(text) + 8 * counts[3]

    def _aligned(self, text: bytes, a: list[int], b: list[int]) -> tuple[str, tuple[int, int, int, int]]:
        """The groups of a segment as text, and its sizes; its links are appended to ``links``."""
        a_bytes, b_bytes = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if b"".join(a_bytes) != text or b"".join(b_bytes) != text:
            return "", (0, 0, 0, 0)
        links, groups, group = [], [], [str(a[0]), "|", str(b[0])]
        i = j = 0
        a_end, b_end = len(a_bytes[0]), len(b_bytes[0])
        while True:
            links.append(a[i] << 32 | b[j])
            if a_end < b_end:
                i += 1
                a_end += len(a_bytes[i])
                group[0] += f",{a[i]}"
            elif b_end < a_end:
                j += 1
                b_end += len(b_bytes[j])
                group[2] += f",{b[j]}"
            else:
                groups.append("".join(group))
                i, j = i + 1, j + 1
                if i == len(a):
                    break
                a_end, b_end = a_end + len(a_bytes[i]), b_end + len(b_bytes[j])
                group = [str(a[i]), "|", str(b[j])]
        self.links.extend(links)
        return ";".join(groups), (len(a), len(b), len(groups), len(links))

    def document(self, segments: list[str]) -> tuple[list[int], str, np.ndarray]:
        """The four sizes, groups and links of a text of known ``segments``; all empty where a tokenizer changes it."""
        found = np.array([self.numbers[s] for s in segments], np.int64)
        sizes = np.frombuffer(self.sizes, np.int64).reshape(-1, 5)
        counts = sizes[found]
        if not counts[:, 0].all():
            return [0] * 4, "", np.empty(0, np.int64)
        before = np.cumsum(counts[:, 3]) - counts[:, 3]
        places = np.repeat(sizes[found - 1, 4] - before, counts[:, 3]) + np.arange(counts[:, 3].sum())
        groups = self.groups
        text = ";".join([groups[n - 1] for n in found.tolist()])
        return counts[:, :4].sum(axis=0).tolist(), text, np.frombuffer(self.links, np.int64)[places]


@lru_cache(maxsize=1)
def segment_aligner(byte_level_path: str, pieces_path: str) -> SegmentAligner:
    """One aligner for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    return SegmentAligner(byte_level_path, pieces_path)


def bitmap(places: np.ndarray, size: int) -> bytes:
    """The set ``places`` (sorted, below ``size``) as its 16-bit members or, where shorter, one bit a place."""
    if 16 * len(places) <= size:
        return b"\0" + places.astype("<u2").tobytes()
    bits = np.zeros(size, np.uint8)
    bits[places] = 1
    return b"\1" + np.packbits(bits, bitorder="little").tobytes()


def places(bits: bytes) -> np.ndarray:
    """The members of a :func:`bitmap`."""
    if bits[0] == 0:
        return np.frombuffer(bits, "<u2", offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8, offset=1), bitorder="little"))


def pair_bitmaps(pairs: np.ndarray, docs: np.ndarray, counts: np.ndarray, size: int) -> Iterator[tuple]:
    """(a, b, documents, links, planes) for a block of ``size`` documents.

    ``counts`` has the number of links of a pair in a document; documents rise within a pair.
    """
    order = np.argsort(pairs, kind="stable")
    pairs, docs, counts = pairs[order], docs[order], counts[order]
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    for at, end in zip(starts.tolist(), [*starts[1:].tolist(), len(pairs)], strict=True):
        found, links = docs[at:end], counts[at:end]
        planes = [found[links >> k & 1 == 1] for k in range(int(links.max()).bit_length())]
        merged = reduce(np.union1d, planes)
        yield (
            int(pairs[at]) >> 32,
            int(pairs[at]) & 0xFFFFFFFF,
            len(merged),
            sum(len(p) << k for k, p in enumerate(planes)),
            [bitmap(p, size) for p in planes],
        )


DOC_FIELDS = ["block", "place", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
PAIR_FIELDS = ["block", "a", "b", "documents", "links", "planes"]


class _Block:
    """Documents whose bitmaps are made together, under one block number."""

    def __init__(self, number: int):
        self.number, self.docs, self.size = number, 0, 0
        self.parts: list[tuple[np.ndarray, ...]] = []

    def add(self, segments: list[str], aligner: SegmentAligner) -> tuple:
        """Index one document and return its ``DOC_FIELDS``."""
        sizes, groups, links = aligner.document(segments)
        place, self.docs = self.docs, self.docs + 1
        if len(links):
            links, counts = np.unique(links, return_counts=True)
            self.parts.append((links, np.full(len(links), place), counts))
            self.size += len(links)
        return (self.number, place, *sizes, sha256(groups.encode()).hexdigest() if groups else "")

    def bitmaps(self) -> list[tuple]:
        """The ``PAIR_FIELDS`` of every pair linked in the block."""
        if not self.parts:
            return []
        merged = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        return [(self.number, *row) for row in pair_bitmaps(*merged, self.docs)]


def aligned_documents(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """A row for each document with its counts, and a row for each pair and block with its bitmaps.

    Rows of pairs have a null ``place``.  Both kinds are made in one pass and have to
    be stored together, since a document's place only means something within its block.
    """
    fields = "block bigint, place bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
    pairs = "a bigint, b bigint, documents bigint, links bigint, planes array<binary>"
    rows = docs.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(f"{fields}, {pairs}").fields])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = segment_aligner(byte_level_path, pieces_path)
        block = _Block(TaskContext.get().partitionId() << 32)

        def batch_of(names: list[str], rows: list[tuple], ids: pa.Array | None = None) -> pa.RecordBatch:
            known = dict(zip(names, zip(*rows, strict=True), strict=True)) | ({} if ids is None else {"doc_id": ids})
            types = to_arrow_schema(schema)
            columns = [pa.array(known[f.name], f.type) if f.name in known else pa.nulls(len(rows), f.type) for f in types]
            return pa.RecordBatch.from_arrays(columns, schema=types)

        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                texts = [SEGMENT.findall(" " + t) if t else [] for t in part["text"].to_pylist()]
                if aligner.held > 1 << 26:
                    aligner.clear()
                aligner.learn({s for segments in texts for s in segments})
                yield batch_of(DOC_FIELDS, [block.add(segments, aligner) for segments in texts], part["doc_id"])
                if block.docs > BLOCK_DOCS - 256 or block.size > BLOCK_LINKS:
                    if found := block.bitmaps():
                        yield batch_of(PAIR_FIELDS, found)
                    block = _Block(block.number + 1)
        if found := block.bitmaps():
            yield batch_of(PAIR_FIELDS, found)

    return rows.mapInArrow(work, schema)


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, documents, links, best) of every linked pair of ids in a stored :func:`aligned_documents`.

    ``best`` tells whether no other pair with the same ``b`` has more links.
    The rows grow with the two vocabularies, not with the corpus.
    """
    counts = index.where("place is null").groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def _postings_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, place, n_best, count_sum) from the scored bitmaps, sorted by block."""

    def sums(block: int, totals: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(totals[1])
        columns = [np.full(len(at), block), at, totals[0, at], totals[1, at]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "place", "n_best", "count_sum"])

    last, totals = None, np.zeros((2, BLOCK_DOCS), np.int64)
    for batch in batches:
        names = ("block", "planes", "total", "best")
        for block, planes, count, best in zip(*(batch[n].to_pylist() for n in names), strict=True):
            if block != last:
                if last is not None:
                    yield sums(last, totals)
                last, totals = block, np.zeros((2, BLOCK_DOCS), np.int64)
            for k, plane in enumerate(planes):
                found = places(plane)
                totals[1, found] += count << k
                if best:
                    totals[0, found] += 1 << k
    if last is not None:
        yield sums(last, totals)


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a piece tokenizer (B) line up in each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Both
    tokenizers see a space before the text and take special tokens' names as
    plain text.  Offsets where tokens of both end cut them into groups.  Every
    two tokens that share bytes are linked.  Texts that are null, empty, or
    changed by a tokenizer have no tokens.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair of ids
    is linked most often of all pairs with that id of B, ties included), count_sum
    (over the links: how often their pair is linked in the corpus) and
    groups_sha256 (of "a1,a2|b1;a3|b2,b3"; '' without tokens), one row per input row.
    """
    index = stored(aligned_documents(docs, byte_level_path, pieces_path), "pair-bitmaps")
    scores = stored(pair_counts(index).select("a", "b", F.col("links").alias("total"), "best"), "pair-counts")
    scored = (
        index.where("place is null")
        .select("a", "b", "block", "planes")
        .join(scores, ["a", "b"])
        .select("block", "planes", "total", "best")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_postings_sums, "block bigint, place bigint, n_best bigint, count_sum bigint")
    )
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    rows = index.where("place is not null").drop("a", "b", "documents", "links", "planes")
    return rows.join(scored, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256"
    )

"""Hierarchical multi-length packing of tokenized documents.

Full windows are cut off a document first.  What is left is routed to the
shortest context tier that holds it.  Each tier is packed from the longest down: a
window starts with one of its tier's pieces, and its gap is filled with the
largest shorter pieces that fit, the last of them cut to size.  All windows are
full powers of two, so equal step groups are cut from them in order of length.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.tokens import piece_ids


class Piece(NamedTuple):
    """``length`` tokens of document number ``doc`` from token ``start`` on; sorts by length."""

    length: int
    doc: int
    start: int


def _cut(piece: Piece, length: int) -> tuple[Piece, Piece]:
    return piece._replace(length=length), Piece(piece.length - length, piece.doc, piece.start + length)


def packed_windows(lengths: list[int], longest: int = 1024, shortest: int = 128) -> Iterator[list[Piece]]:
    """Windows that hold documents of the given ``lengths`` (in tokens), all full, longest first.

    ``longest`` and ``shortest`` are the outer context tiers, powers of two.  The
    last few tokens go to windows of still smaller powers of two.
    """
    pieces: list[Piece] = []
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        yield from ([Piece(longest, doc, start)] for start in range(0, whole, longest))
        if length > whole:
            pieces.append(Piece(length - whole, doc, whole))
    pieces.sort()
    left = sum(p.length for p in pieces)
    while left:
        tier = max(shortest, 1 << (pieces[-1].length - 1).bit_length())
        gap = min(tier, 1 << (left.bit_length() - 1))
        left -= gap
        window = []
        while gap:
            fitting = bisect_right(pieces, gap, key=lambda p: p.length)
            if fitting:
                window.append(pieces.pop(fitting - 1))
            else:
                part, rest = _cut(pieces.pop(0), gap)
                window.append(part)
                insort(pieces, rest)
            gap -= window[-1].length
        yield window


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    longest: int = 1024,
    step_tokens: int = 1 << 16,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize and pack every document; one row for each piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document is its text's ids and then ``end_id``; a null text counts as
    empty.  ``tokenizer`` is the path of a tokenizers file that every executor can
    read.  Documents are packed where they are read, in pools of about
    ``pool_tokens``, without a shuffle; rows that repeat are packed each.

    Returns doc_id, start (the document's ids before the piece), length, ids
    (little-endian 32-bit), doc_tokens, sequence_id, offset (in the sequence),
    window (the sequence's length) and step_id.  All windows of a step together
    have ``step_tokens`` tokens, except in a pool's last step.
    """
    if longest & (longest - 1) or step_tokens % longest:
        raise ValueError("longest must be a power of two that divides step_tokens")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint,"
        " sequence_id bigint, offset bigint, window bigint, step_id bigint"
    )
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_ids(tokenizer).encode
        # Unique over partitions, and the same when a lost partition is packed again.
        sequence = steps = TaskContext.get().partitionId() << 40

        def packed(ids: list, texts: list[bytes], kind: pa.DataType) -> pa.RecordBatch:
            nonlocal sequence, steps
            rows, tokens = [], 0
            for window in packed_windows([len(t) // 4 for t in texts], longest):
                size, offset = sum(p.length for p in window), 0
                step = steps + tokens // step_tokens
                for length, doc, start in window:
                    part = texts[doc][4 * start : 4 * (start + length)]
                    rows.append((ids[doc], start, length, part, len(texts[doc]) // 4, sequence, offset, size, step))
                    offset += length
                sequence, tokens = sequence + 1, tokens + size
            steps += -(-tokens // step_tokens)
            columns = zip(*rows, strict=True)
            types = [kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc_id)
                texts.append(encode(text.as_py()) + end)
                held += len(texts[-1]) // 4
                if held >= pool_tokens:
                    yield packed(ids, texts, batch["doc_id"].type)
                    ids, texts, held = [], [], 0
        if ids:
            yield packed(ids, texts, batch["doc_id"].type)

    names = [c.split()[0] for c in schema.split(",")]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pack, schema)

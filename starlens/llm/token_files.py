"""Token-id files: fixed-size id blocks, stored as compressed byte planes.

A block of 32-bit ids is transposed, so that all lowest bytes come first, then
all second ones, and so on; the high planes are nearly constant and compress to
almost nothing.  Each plane is a zstandard frame.  The file ends with its index (two
Arrow tables: the blocks' plane sizes, the documents' lengths) and its size, so
any block can be read on its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.common import stored
from starlens.llm.tokens import piece_ids
from starlens.session import new_run_dir


# Words whose ids a Python worker remembers, in about 300 MB.
KNOWN_WORDS = 2_000_000


def _table(**columns: list) -> bytes:
    table = pa.table({name: pa.array(values, pa.int64()) for name, values in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return zstandard.compress(sink.getvalue().to_pybytes())


def _untable(data: bytes) -> dict[str, list]:
    return pa.ipc.open_stream(zstandard.decompress(data)).read_all().to_pydict()


class TokenWriter:
    """Writes documents' ids to one file; keeps one block in memory."""

    def __init__(self, sink, block_ids: int = 1 << 16):
        self.sink, self.block_bytes = sink, 4 * block_ids
        self.pending, self.planes = bytearray(), [[], [], [], []]
        self.doc_ids, self.lengths = [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.pending += ids
        while len(self.pending) >= self.block_bytes:
            self._write(self.pending[: self.block_bytes])
            del self.pending[: self.block_bytes]

    def _write(self, block: bytes) -> None:
        for sizes, plane in zip(self.planes, np.frombuffer(block, np.uint8).reshape(-1, 4).T, strict=True):
            frame = zstandard.compress(plane.tobytes())
            sizes.append(len(frame))
            self.sink.write(frame)

    def close(self) -> None:
        if self.pending:
            self._write(self.pending)
        blocks = _table(**{f"plane{k}": sizes for k, sizes in enumerate(self.planes)})
        docs = _table(doc_id=self.doc_ids, length=self.lengths)
        self.sink.write(blocks + docs + len(blocks).to_bytes(8, "little") + len(docs).to_bytes(8, "little"))


def read_tokens(source) -> Iterator[tuple[int | None, int, Iterator[bytes]]]:
    """(doc_id, length, its ids part by part) of every document in a file, in order.

    The parts have to be used up before the next document; one block is held at a time.
    """
    source.seek(source.size() - 16)
    n_blocks, n_docs = (int.from_bytes(source.read(8), "little") for _ in range(2))
    source.seek(source.size() - 16 - n_blocks - n_docs)
    planes, docs = _untable(source.read(n_blocks)), _untable(source.read(n_docs))
    source.seek(0)

    def blocks() -> Iterator[bytes]:
        for sizes in zip(*planes.values(), strict=True):
            rows = [np.frombuffer(zstandard.decompress(source.read(size)), np.uint8) for size in sizes]
            yield np.stack(rows, axis=1).tobytes()

    coming, held = blocks(), memoryview(b"")

    def parts(length: int) -> Iterator[bytes]:
        nonlocal held
        left = 4 * length
        while left:
            held = held or memoryview(next(coming))
            yield held[:left]
            left, held = left - len(held[:left]), held[left:]

    for doc_id, length in zip(docs["doc_id"], docs["length"], strict=True):
        yield doc_id, length, parts(length)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Tokenize every document and write the ids to files in ascending doc_id order.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  A null text counts as empty; a document's ids end with
    ``end_id``.  Null ids come first, rows with equal ids follow each other by
    text.  ``folder`` (default: a new one in the cluster's shared folder) has to be
    reachable by every executor.

    Returns the list of files, one row each: part (their order), path, n_docs, n_tokens.
    A task that runs again writes a new file, and only listed files count.
    """
    target = folder or new_run_dir(docs.sparkSession, "token-files")
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = piece_ids(tokenizer, KNOWN_WORDS).encode_all, TaskContext.get().partitionId()
        store, root = FileSystem.from_uri(target)
        store.create_dir(root, recursive=True)
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex}.ids"
        with store.open_output_stream(path) as sink:
            writer = TokenWriter(sink)
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist()), strict=True):
                    writer.add(doc_id, ids + end)
            writer.close()
        name = f"{target}/{path.rpartition('/')[2]}"
        row = {"part": part, "path": name, "n_docs": len(writer.lengths), "n_tokens": sum(writer.lengths)}
        yield pa.RecordBatch.from_pylist([row])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "part bigint, path string, n_docs bigint, n_tokens bigint")
    return stored(files, "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in ``files`` (from :func:`write_token_files`), read back from them.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (unsigned, over the little-endian 32-bit ids).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for row in batch.to_pylist():
                store, path = FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as source:
                    start, rows = row["before"], []
                    for doc_id, length, parts in read_tokens(source):
                        check = 0
                        for part in parts:
                            check = crc32(part, check)
                        rows.append((doc_id, start, length, check))
                        start += length
                if rows:
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")  # a row for each file
    placed = stored(files.select("path", before.alias("before")), "token-file-starts")
    spread = placed.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")

"""WARC archives, written and read as tables of payload chunks.

A payload moves as rows of (record, chunk number, data) of bounded size, in both
directions, so no task holds a whole record.  The reader carries the SHA-1 digest
from chunk to chunk; the last chunk's is the payload's.
"""

from __future__ import annotations

import base64
import gzip
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.common import stored, with_groups
from starlens.session import new_run_dir

ID = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint,"
    " chunk bigint, data binary, digest string, last boolean"
)


def _headers(row: dict, date: str) -> bytes:
    """The WARC and HTTP headers of a record."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['payload_bytes']}\r\n\r\n"
    )
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{ID}{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((row["url"] or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Refers-To": f"<{ID}{row['refers_to']}>" if revisit else "",
        "WARC-Profile": REVISIT if revisit else "",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["payload_bytes"]),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value != "")
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def responses(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, key, refers_to) of the pages that repeat a payload of at least ``least_bytes``.

    They refer to the page with the largest id among those with equal payloads;
    ``key`` is the payload's SHA-256.
    """
    long = stored(
        pages.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha2("payload", 256).alias("key")), "payload-keys"
    )
    latest = with_groups(long, "key", refers_to=F.max("page_id")).where("refers_to > page_id")
    return stored(latest.select("page_id", "key", "refers_to").distinct(), "revisits")


def write_warc(
    pages: DataFrame,
    folder: str | None = None,
    least_bytes: int = 1000,
    chunk_bytes: int = 1 << 18,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row of ``pages`` to gzip-compressed archives.

    ``pages`` needs ``page_id`` (an integer), ``url`` and ``html``; other
    columns are ignored.  A null html counts as empty.  A payload of at least
    ``least_bytes`` is stored once, with the largest page_id that has it; the
    others become revisit records.  Rows that repeat a page are records each.
    ``folder`` (default: a new one in the cluster's shared folder) has to be
    reachable by every executor.

    Returns the list of archives (path, n_records).  A task that runs again
    writes a new archive, and only listed ones count.
    """
    target = folder or new_run_dir(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(target)
        store.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        records = 0
        with store.open_output_stream(f"{root}/{name}") as sink:
            for batch in batches:
                data = batch["data"]
                for i, row in enumerate(batch.drop_columns(["data"]).to_pylist()):
                    if row["chunk"] == 0:  # every record is a gzip member of its own
                        member = zlib.compressobj(wbits=31)
                        sink.write(member.compress(_headers(row, date)))
                        records += 1
                    sink.write(member.compress(data[i].as_py()))
                    if row["last"]:
                        sink.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.RecordBatch.from_pylist([{"path": f"{target}/{name}", "n_records": records}])

    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    known = responses(payloads, least_bytes).withColumnRenamed("page_id", "_page")
    # By payload too: rows that share an id can differ in it.
    repeats = (F.col("page_id") == F.col("_page")) & (F.sha2("payload", 256) == F.col("key"))
    size = F.octet_length("payload")
    n_chunks = F.when(F.col("refers_to").isNull(), F.ceil(size / chunk_bytes)).otherwise(0)
    rows = payloads.join(known, repeats, "left").select(
        "page_id", "url", "refers_to", "payload", size.cast("long").alias("payload_bytes"), F.sha1("payload").alias("digest"),
        F.greatest(n_chunks, F.lit(1)).alias("_n"),
    )
    chunks = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("_n") - 1))).select(
        "page_id", "url", "refers_to", "payload_bytes", "digest", "chunk",
        (F.col("chunk") == F.col("_n") - 1).alias("last"),
        F.when(
            F.col("refers_to").isNull(),
            F.substring("payload", (F.col("chunk") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)),
        ).otherwise(F.lit(b"")).alias("data"),
    )
    return stored(chunks.mapInArrow(write, "path string, n_records bigint"), "warc-list")


def _fields(source) -> dict[str, str]:
    """Header lines up to the empty one."""
    lines = iter(lambda: source.readline().rstrip(b"\r\n").decode(), "")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _id(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(ID)
    return int(number) if number else None


def record_chunks(source, chunk_bytes: int) -> Iterator[tuple]:
    """The rows of :data:`CHUNKS` of every record in an uncompressed WARC stream."""
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        warc = _fields(source)
        http = _fields(source)
        size, page = int(http["content-length"]), _id(warc["warc-record-id"])
        declared = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
        if warc["warc-type"] == "revisit":
            yield page, "revisit", _id(warc["warc-refers-to"]), size, 0, b"", declared, True
            continue
        digest, left = sha1(), size
        for chunk in range(max(1, -(-size // chunk_bytes))):
            data = source.read(min(chunk_bytes, left))
            digest.update(data)
            left -= len(data)
            yield page, "response", None, size, chunk, data, digest.hexdigest(), not left
        if digest.hexdigest() != declared:
            raise ValueError(f"page {page}: the payload does not match its digest")


def read_warc(archives: DataFrame, chunk_bytes: int = 1 << 18) -> DataFrame:
    """The chunk table of ``archives`` (from :func:`write_warc`).

    One row per chunk: page_id, record_type, refers_to, payload_bytes (of the
    whole payload), chunk (from 0), data, digest (SHA-1 of the payload up to and
    with this chunk) and last.  An empty payload and a revisit have one empty chunk.
    """
    names = [column.split()[0] for column in CHUNKS.split(",")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.bool_()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["path"].to_pylist():
                store, path = FileSystem.from_uri(archive)
                with store.open_input_stream(path) as raw, gzip.GzipFile(fileobj=raw) as source:
                    rows, held = [], 0
                    for row in record_chunks(source, chunk_bytes):
                        rows.append(row)
                        held += len(row[5]) + 100
                        if held > 1 << 24:
                            yield table(rows)
                            rows, held = [], 0
                    if rows:
                        yield table(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, CHUNKS)

"""From a raw corpus to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)`` with the
columns of the documents table in ``docs`` and returns what it keeps with the same
columns; the last returns packed pieces.  Quality rules judge every row by itself.  The
stages after them decide by ``doc_id``: rows that share one share a decision, and rows
without one stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import quality_rules
from starlens.llm.chunk_dedup import exact_duplicates
from starlens.llm.common import stored
from starlens.llm.packing import pack_documents
from starlens.llm.queries import tokenizer_path
from starlens.llm.simhash import simhash_groups
from starlens.llm.source_mix import mix_sources
from starlens.sources.tables import read_table


def _chosen(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as ``copies`` (doc_id, copies) says; not at all where it is 0.

    The decisions grow with the corpus and can't be broadcast, so rows and decisions
    are brought together by sorting, at any size: each text is shuffled once.
    """
    wanted = copies.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0 and doc_id is not null")
    # Packed, so that no column of the documents can clash with those of the decisions.
    rows = docs.select(F.col("doc_id"), F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    found = rows.where("doc_id is not null").join(stored(wanted, "chosen").hint("merge"), "doc_id")
    repeated = found.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document"))
    return repeated.unionByName(rows.where("doc_id is null").select("document")).select("document.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    return quality_rules.keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _chosen(docs, exact_duplicates(docs).select("doc_id", F.col("kept").cast("int").alias("copies")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    first = F.col("doc_id").eqNullSafe(F.col("component_id")).cast("int")
    return _chosen(docs, simhash_groups(docs).select("doc_id", first.alias("copies")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents, so that the sources come near their target weights."""
    taken = F.round(F.try_divide("taken", "size")).cast("int")
    return _chosen(docs, mix_sources(docs).select("doc_id", F.coalesce(taken, F.lit(0)).alias("copies")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

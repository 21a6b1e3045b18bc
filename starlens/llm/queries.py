"""The training-data operators applied to a corpus folder.

Each function takes ``(spark, tables_dir)`` and returns one row per document, or per
page or piece where it says so.  Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.chunk_dedup import exact_duplicates
from starlens.llm.hard_negatives import mine_hard_negatives
from starlens.llm.lattice_lm import score_documents
from starlens.llm.lsh_forest import near_duplicates
from starlens.llm.packing import pack_documents
from starlens.llm.quality_rules import apply_quality_rules
from starlens.llm.repeats import remove_repeats
from starlens.llm.simhash import simhash_groups
from starlens.llm.source_mix import mix_sources
from starlens.llm.token_files import read_token_files, write_token_files
from starlens.llm.token_alignment import align_tokenizers
from starlens.llm.toxicity import score_toxicity
from starlens.llm.warc import read_warc, write_warc
from starlens.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """The path of a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id's text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the verdict of the learned quality rules."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("source")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints and the groups they link."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per piece of a document in a packed training sequence."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document; fold 1 of 5 is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs, _fold(5) == 1, tokenizer_path("piece_bpe_32k.model"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back, one row per page."""
    chunks = read_warc(write_warc(read_table(spark, tables_dir, "pages")))
    return chunks.where("last").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token-id files and list the documents read back."""
    docs = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, tokenizer_path("word_bpe_49k.json"), end_id=2))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores and spans; fold 2 of 4 is held out from training."""
    labels = read_table(spark, tables_dir, "labels").where(_fold(4) != 2)
    scores = score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scores.withColumns({"held_out": _fold(4) == 2, "predicted": (F.col("score") >= 0.3).cast("int")})


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 35-word passages that occur elsewhere."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept_text")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, over components in steps of 1/256.

    A seventh of the vectors get the next label, so that some near neighbours
    are of another label.  Vectors with a null or non-finite component take no part.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return mine_hard_negatives(
        vectors.where(finite).select(
            "vec_id",
            shifted.alias("label"),
            F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("components"),
            (F.col("vec_id") % 100 == 0).alias("is_anchor"),
        )
    )


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    docs = read_table(spark, tables_dir, "documents")
    return align_tokenizers(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))

"""Exact deduplication by content-defined chunk recipes.

Every text is cut into chunks at sentence and line ends, so equal passages give
equal chunks wherever they stand.  Each distinct chunk gets one identifier, and
a text becomes its recipe: the ordered list of its chunks' identifiers.  Texts
are equal when their recipes are.  A chunk's text moves once, to verify that no
two different chunks share an identifier; after that only recipes move.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.common import lower_ascii, stored, with_groups

# At least 256 characters up to the next sentence or line end; 2,048 at most.
CHUNK = r"(?s).{255,2047}?[.!?\n]|.{1,2048}"


def chunks(text: Column) -> Column:
    """The chunks of ``text``; joined, they give the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, attempt: int) -> Column:
    """A 128-bit identifier of a chunk; every attempt gives other ones."""
    return F.struct(
        F.xxhash64(F.lit(2 * attempt), chunk).alias("high"), F.xxhash64(F.lit(2 * attempt + 1), chunk).alias("low")
    )


def verified_attempt(texts: DataFrame, identify: Callable[[Column, int], Column] = identifier) -> int:
    """The first attempt whose identifiers differ for all different chunks of column ``text``."""
    pieces = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    for attempt in count():
        named = pieces.select(identify(F.col("chunk"), attempt).alias("identifier"), "chunk")
        texts_of = named.groupBy("identifier").agg(F.count_distinct("chunk").alias("texts"))
        if texts_of.where("texts > 1").isEmpty():
            return attempt


def exact_duplicates(docs: DataFrame, identify: Callable[[Column, int], Column] = identifier) -> DataFrame:
    """Which document of each group of equal texts stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    are compared after lower-casing A-Z.  A null text counts as empty, and
    empty texts equal each other.  The largest ``doc_id`` of a group stays; a
    null id stays only where the group has no other.  Rows that repeat an id
    and its text share the outcome.

    Returns doc_id, keep_id (the document that stays), group_size, kept and
    text_sha256 (of the lower-cased text), one row per input row.
    """
    texts = docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    attempt = verified_attempt(texts, identify)
    recipes = stored(
        texts.select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(chunks(F.col("text")), lambda c: identify(c, attempt)).alias("recipe"),
        ),
        "recipes",
    )
    grouped = with_groups(recipes, "recipe", last_id=F.max("doc_id"), copies=F.count(F.lit(1)))
    keep_id = F.coalesce("last_id", "doc_id")
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )

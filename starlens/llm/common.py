"""Text expressions and table helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import new_run_dir

# A word is a run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of ``text`` in order, as an array."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs only the reading tasks, and what
    is derived from the table sees the same rows each time.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` plus each row's 0-based position in ``order``.

    Rows are range-partitioned and numbered within each part; one row for each
    part then gives the number of rows before it.
    """
    parts = stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "numbered")
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (
        parts.join(before, "_part")
        .withColumn(name, F.col("_before") + within)
        .select(*df.columns, name)
    )


def with_groups(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """``df`` plus aggregates over the rows that share ``key``; null for rows alone with theirs.

    The aggregates are combined before the shuffle and stored, so joining them
    back is a plain join of two tables, which adaptive execution can split
    where one group holds a large part of the rows.  ``df`` is read twice and
    has to be cheap to read.
    """
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *[a.alias(n) for n, a in aggregates.items()])
    shared = stored(groups.where("_n > 1").drop("_n").withColumnRenamed(key, "_key"), "groups")
    return df.join(shared, df[key].eqNullSafe(shared["_key"]), "left").drop("_key")

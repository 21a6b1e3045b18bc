"""Row-level guards that fail a job on data the operators cannot handle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail the job on a row with a null in any of ``columns``.

    Grouping would otherwise pool every null key into one group.  The check
    is a filter, so it survives column pruning and runs inside the scan's
    code-generated stage.  Joins let Spark add inferred not-null filters next
    to it, so every plan that relies on the check also feeds the guarded rows
    into an aggregate with no join (a row count or a per-key total), where
    each row reaches it.
    """
    bad = None
    for c in columns:
        cond = F.col(c).isNull()
        bad = cond if bad is None else bad | cond
    message = F.lit(f"null value in one of the required columns {', '.join(columns)}")
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))

"""Quality checks and pair profiles on small rows with odd values."""

from starlens.operators import quality
from tests.helpers import reviews_df


def test_quality_summary_counts(spark):
    # Made-up rows: exact copies with a NaN rating and null ts, untrimmed and empty IDs.
    rows = [
        ("P1", "U1", float("nan"), None),
        ("P1", "U1", float("nan"), None),
        (" P2", "U1", 5.0, 1),
        ("P2", "U1", 5.0, 2),
        ("", "U2", 0.0, 3),
    ]
    got = dict(quality.review_quality_summary(reviews_df(spark, rows)).collect())
    assert got == {
        "rows": 5,
        "duplicate_rows": 1,
        "repeat_pairs": 1,
        "null_ts": 2,
        "rating_out_of_range": 3,
        "untrimmed_or_empty_id": 2,
    }
    empty = dict(quality.review_quality_summary(reviews_df(spark, [])).collect())
    assert set(empty.values()) == {0} and len(empty) == 6


def test_repeat_pairs_keep_null_times(spark):
    rows = [("P1", "U1", 5.0, None), ("P1", "U1", 3.0, None), ("P1", "U1", 3.0, 7), ("P2", "U1", 1.0, 1)]
    got = [tuple(r) for r in quality.repeat_review_pairs(reviews_df(spark, rows)).collect()]
    assert got == [("U1", "P1", 3, 2, 3.0, 5.0, 7, 7)]

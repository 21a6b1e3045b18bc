"""The dense core against repeated counting in plain Python."""

from collections import Counter

import pytest

from starlens.operators import core
from starlens.operators.core import core_reviews
from starlens.sources.tables import read_reviews
from tests.helpers import bag, reviews_df


def _core(rows: list[tuple], least: int) -> list[tuple]:
    while True:
        users, products = Counter(r[1] for r in rows), Counter(r[0] for r in rows)
        kept = [r for r in rows if users[r[1]] >= least and products[r[0]] >= least]
        if len(kept) == len(rows):
            return rows
        rows = kept


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_core_matches_repeated_counting(spark, data_dir, folder):
    reviews = read_reviews(spark, f"{data_dir}/{folder}").select("product_id", "user_id", "rating", "ts")
    core = core_reviews(reviews)
    assert bag(core.collect()) == bag(_core([tuple(r) for r in reviews.collect()], 5))


def test_one_missing_row_can_empty_the_core(spark):
    # A chain: each product is held up by the next user.
    rows = [(f"P{k + j}", f"U{k}", 1.0, None) for k in range(6) for j in range(2)]
    assert core_reviews(reviews_df(spark, rows), 2).count() == 0
    ring = [*rows, ("P0", "U6", 1.0, None), ("P6", "U6", 1.0, None)]
    assert core_reviews(reviews_df(spark, ring), 2).count() == len(ring)
    assert core_reviews(reviews_df(spark, []), 2).count() == 0


def test_pairs_are_not_stored_again_for_every_short_list(spark, monkeypatch):
    rows = [(f"P{k + j}", f"U{k}", 1.0, None) for k in range(6) for j in range(2)]
    reviews = reviews_df(spark, [*rows, *[(f"Q{k % 2}", f"V{k // 2}", 2.0, None) for k in range(4)]])
    checkpoint, stored = type(reviews).checkpoint, []

    def counted(df, *args, **kwargs):
        stored.append(df.columns)
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(reviews), "checkpoint", counted)
    assert core_reviews(reviews, 2).count() == 4
    assert sum(len(columns) > 1 for columns in stored) == 1
    # With long lists, and with many short ones, the remaining pairs are stored.
    for name, value in (("MOST_LISTS", 2), ("SHORT_LIST", 0)):
        monkeypatch.setattr(core, name, value)
        stored.clear()
        assert core_reviews(reviews, 2).count() == 4
        assert sum(len(columns) > 1 for columns in stored) > 1

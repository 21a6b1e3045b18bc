"""Approximate statistics against exact answers computed in DuckDB."""

import numpy as np
import pytest

from starlens.operators import approx
from starlens.sources.tables import read_reviews
from tests.helpers import duck


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_users_within_two_percent(spark, tables):
    exact = duck(tables).execute("SELECT COUNT(DISTINCT user_id) FROM reviews").fetchone()[0]
    first = approx.approx_count_users(read_reviews(spark, tables)).first().approx_n_users
    again = approx.approx_count_users(read_reviews(spark, tables)).first().approx_n_users
    assert abs(first - exact) <= 0.02 * exact
    assert first == again


def _rank_ok(values: np.ndarray, v: float, q: float, tol: float = 0.001) -> bool:
    below = np.mean(values < v)
    at_or_below = np.mean(values <= v)
    return v in values and below <= q + tol and at_or_below >= q - tol


def test_user_review_count_quantiles(spark, tables):
    counts = np.array([c for (c,) in duck(tables).execute("SELECT COUNT(*) FROM reviews GROUP BY user_id").fetchall()])
    rows = approx.approx_user_review_count_quantiles(read_reviews(spark, tables)).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert _rank_ok(counts, r.n_reviews, r.q)


def test_normalized_rating_quantiles(spark, tables):
    sql = """
    WITH t AS (SELECT user_id, COUNT(*) n, SUM(rating) s FROM reviews GROUP BY user_id)
    SELECT (r.rating * t.n - t.s) / t.n FROM reviews r JOIN t USING (user_id)
    """
    values = np.array([v for (v,) in duck(tables).execute(sql).fetchall()])
    rows = approx.approx_normalized_rating_quantiles(read_reviews(spark, tables)).collect()
    assert [r.q for r in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        nearest = values[np.argmin(np.abs(values - r.norm_rating))]
        assert abs(nearest - r.norm_rating) <= 1e-9 * max(1.0, abs(nearest))
        assert _rank_ok(values, nearest, r.q)


def test_hot_products_bounds(spark, tables):
    con = duck(tables)
    total = con.execute("SELECT COUNT(*) FROM reviews").fetchone()[0]
    counts = dict(con.execute("SELECT product_id, COUNT(*) FROM reviews GROUP BY 1").fetchall())
    got = {r.product_id: r.approx_reviews for r in approx.approx_hot_products(read_reviews(spark, tables)).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.009 * total for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)

"""Golden fixtures and properties of normalization, user profiles and ranking."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.operators import normalize, ranking
from starlens.sources.tables import read_reviews
from tests.helpers import bag, csv_reviews, reviews_df

BASIC = """
P1,U1,5.0,1000
P2,U1,3.0,1001
P3,U1,1.0,1002
P1,U2,2.0,1003
P2,U2,5.0,1004
P4,U3,4.0,1005
P3,U4,4.0,1006
P5,U4,3.0,1007
P6,U4,1.0,1008
P5,U4,2.0,1009
"""


@pytest.fixture()
def basic(spark):
    return csv_reviews(spark, BASIC)


def test_normalized_and_ranking(basic):
    norms = sorted((r.ts, r.norm_rating) for r in normalize.normalized_ratings(basic).collect())
    assert [n for _, n in norms] == [2.0, 0.0, -2.0, -1.5, 1.5, 0.0, 1.5, 0.5, -1.5, -0.5]
    ranked = [(r.product_id, r.max_norm_rating) for r in ranking.top_rated_products(basic, 100).collect()]
    assert ranked == [("P1", 2.0), ("P2", 1.5), ("P3", 1.5), ("P5", 0.5), ("P4", 0.0), ("P6", -1.5)]
    assert [r.product_id for r in ranking.top_rated_products(basic, 2).collect()] == ["P1", "P2"]
    assert ranking.top_rated_products(basic, 0).count() == 0
    assert ranking.top_rated_products(basic, -1).count() == 0


def test_repeat_reviews_keep_multiplicity(spark):
    df = csv_reviews(spark, "P1,U1,5.0,1\nP1,U1,2.0,2\nP2,U1,2.0,3")
    assert normalize.normalized_ratings(df).count() == 3
    assert normalize.join_user_means(df).count() == 5
    assert [(r.product_id, r.max_norm_rating) for r in ranking.top_rated_products(df, 10).collect()] == [
        ("P1", 2.0),
        ("P2", -1.0),
    ]


def test_a_frequent_pair_is_repeated_by_many_tasks(spark):
    df = reviews_df(spark, [("P1", "U1", float(i % 5), i) for i in range(1001)] + [("P2", "U1", 1.0, 1)]).coalesce(1)
    tasks = normalize.join_user_means(df).groupBy("product_id", F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in tasks) == 1001 * 1001 + 1
    assert max(r["count"] for r in tasks) < 1001 * 1001 / 2


def test_true_ties_stay_tied(spark):
    df = csv_reviews(
        spark,
        "A,U1,3.0,1\nX,U1,1.0,2\nY,U1,1.0,3\nB,U2,4.0,4\nX,U2,2.0,5\nY,U2,2.0,6\nC,U3,5.0,7\nX,U3,3.0,8\nY,U3,3.0,9",
    )
    top = ranking.top_rated_products(df, 3).collect()
    assert [r.product_id for r in top] == ["A", "B", "C"]
    assert len({r.max_norm_rating for r in top}) == 1
    f32 = {r.product_id: r.max_norm_rating for r in ranking.top_rated_products_f32(df, 3).collect()}
    assert ranking.top_rated_products_f32(df, 1).first().product_id == "A"
    assert f32["A"] == float(np.float32(1.3333334))
    assert f32["B"] == f32["C"] == float(np.float32(1.3333333))


def test_nan_ratings_rank_first(spark):
    df = reviews_df(spark, [("P1", "U1", float("nan"), 1), ("P2", "U1", 3.0, 2), ("P2", "U2", 5.0, 3), ("P3", "U2", 1.0, 4)])
    out = [(r.product_id, r.max_norm_rating) for r in ranking.top_rated_products(df, 10).collect()]
    assert [p for p, _ in out] == ["P1", "P2", "P3"]
    assert out[0][1] != out[0][1] and out[1][1] != out[1][1] and out[2][1] == -2.0


def _random_reviews(seed, n=400, users_=25, products=30, heavy=True):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        u = "HEAVY" if heavy and rng.random() < 0.3 else f"U{rng.randrange(users_)}"
        p = f"P{min(int(rng.expovariate(0.15)), products)}"
        rows.append((p, u, float(rng.randint(1, 5)), i))
    return rows


def _brute_force_scores(rows):
    totals = {}
    for _, u, r, _ in rows:
        n, s = totals.get(u, (0, 0.0))
        totals[u] = (n + 1, s + r)
    best = {}
    for p, u, r, _ in rows:
        n, s = totals[u]
        v = (r * n - s) / n
        best[p] = max(best.get(p, v), v)
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_under_skew(spark, seed):
    rows = _random_reviews(seed)
    df = reviews_df(spark, rows)
    best = _brute_force_scores(rows)
    expected = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))
    # All keys hot, all keys cold and the default split give the same scores.
    for fraction in (1e-9, 1.0, 0.05):
        got = {r.product_id: r.max_norm_rating for r in ranking.max_normalized_ratings(df, fraction).collect()}
        assert got == pytest.approx(best, abs=1e-12)
    top = [(r.product_id, r.max_norm_rating) for r in ranking.top_rated_products(df, 10).collect()]
    assert [p for p, _ in top] == [p for p, _ in expected[:10]]
    assert ranking.top_rated_products(df, 10, strategy="window").collect() == ranking.top_rated_products(df, 10).collect()
    assert bag(normalize.normalized_ratings(df, strategy="window").collect()) == bag(normalize.normalized_ratings(df).collect())
    norm_rows = normalize.normalized_ratings(df, 0.05)
    sums = norm_rows.groupBy("user_id").agg(F.sum("norm_rating").alias("s")).collect()
    assert all(abs(r.s) < 1e-9 for r in sums)
    assert bag(normalize.join_user_means(df, 0.05).collect()) == bag(normalize.join_user_means(df, 1.0).collect())


def test_shifting_one_user_changes_nothing(spark):
    rows = _random_reviews(7)
    shifted = [(p, u, r + 3.0 if u == "HEAVY" else r, t) for p, u, r, t in rows]
    a = ranking.top_rated_products(reviews_df(spark, rows), 10).collect()
    b = ranking.top_rated_products(reviews_df(spark, shifted), 10).collect()
    assert a == b


def test_top_t_is_prefix_of_top_t_plus_one(spark):
    df = reviews_df(spark, _random_reviews(11))
    for t in (1, 5, 9):
        assert ranking.top_rated_products(df, t).collect() == ranking.top_rated_products(df, t + 1).collect()[:t]


def test_rank_products_is_consecutive(spark):
    df = reviews_df(spark, _random_reviews(5, n=600, products=200))
    ranked = ranking.rank_products(ranking.max_normalized_ratings(df).repartition(5)).collect()
    ordered = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(ranked) + 1))
    keys = [(-r.max_norm_rating, r.product_id) for r in ordered]
    assert keys == sorted(keys)
    top = [(r.product_id, r.max_norm_rating) for r in ranking.top_rated_products(df, 10).collect()]
    assert [(r.product_id, r.max_norm_rating) for r in ordered[:10]] == top


def test_best_review_comes_from_one_row(spark):
    rows = _random_reviews(9)
    df = reviews_df(spark, rows)
    best = _brute_force_scores(rows)
    totals = {}
    for _, u, r, _ in rows:
        n, s = totals.get(u, (0, 0.0))
        totals[u] = (n + 1, s + r)
    by_row = {(p, u, r, t) for p, u, r, t in rows}
    for r in ranking.best_review_per_product(df).collect():
        assert r.max_norm_rating == pytest.approx(best[r.product_id], abs=1e-12)
        assert (r.product_id, r.user_id, r.rating, r.ts) in by_row
        n, s = totals[r.user_id]
        assert (r.rating * n - s) / n == pytest.approx(r.max_norm_rating, abs=1e-12)


def test_input_order_changes_nothing(spark):
    rows = _random_reviews(13)
    forward = ranking.top_rated_products(reviews_df(spark, rows), 10).collect()
    backward = ranking.top_rated_products(reviews_df(spark, list(reversed(rows))).repartition(7), 10).collect()
    assert forward == backward


def test_join_user_means_reads_the_reviews_few_times(spark, data_dir):
    joined = normalize.join_user_means(read_reviews(spark, f"{data_dir}/sf0.001"))
    joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("FileScan") <= 4


def test_join_user_means_repeats_a_very_frequent_pair(spark):
    rows = [("P1", "U1", float(k % 5 + 1), k) for k in range(1100)]
    assert normalize.join_user_means(reviews_df(spark, rows)).count() == 1100 * 1100

"""Features as of a review, bursts, monthly sketches and stored run figures."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from starlens.operators import bursts, history
from tests.helpers import bag, reviews_df

DAY = 86400


def _rows(seed):
    """Made-up reviews with equal times, missing times, negative ones and milliseconds."""
    rng = random.Random(seed)
    times = [None, 0, -5, DAY, 1_400_000_000_000, *[rng.randrange(20 * DAY) for _ in range(60)], *range(5 * DAY, 9 * DAY, DAY)]
    rows = [(rng.choice("PQR"), rng.choice(["BULK", "BULK", "u", "U"]), float(rng.randint(0, 5)), rng.choice(times)) for _ in range(250)]
    return rows + rows[:9]


def test_features_use_earlier_rows_only(spark):
    rows = _rows(1)

    def before(at, key, ts):
        past = [r[2] for r in rows if r[at] == key and None not in (r[3], ts) and r[3] < ts]
        return len(past), sum(past) / len(past) if past else None

    want = []
    for p, u, rating, ts in rows:
        (n, mean), product = before(1, u, ts), before(0, p, ts)
        want.append((p, u, rating, ts, n, mean, *product, None if mean is None else rating - mean))
    assert bag(history.review_features_as_of(reviews_df(spark, rows)).collect()) == bag(want)


def test_later_rows_change_no_feature(spark):
    rows = [r for r in _rows(2) if r[3] is not None]
    cut = 10 * DAY
    early = [r for r in rows if r[3] <= cut]
    whole = history.review_features_as_of(reviews_df(spark, rows)).where(f"ts <= {cut}").collect()
    assert bag(whole) == bag(history.review_features_as_of(reviews_df(spark, early)).collect())


@pytest.mark.parametrize("gap", [DAY, 3600])
def test_bursts_end_at_a_longer_gap(spark, gap):
    rows, by_product, want = _rows(3), defaultdict(list), []
    for p, u, rating, ts in rows:
        if ts is not None:
            by_product[p].append((ts, u, rating))
    for p, found in by_product.items():
        found.sort()
        runs = [[found[0]]]
        for row in found[1:]:
            if row[0] - runs[-1][-1][0] > gap:
                runs.append([])
            runs[-1].append(row)
        for run in (r for r in runs if len(r) >= 5):
            want.append((p, run[0][0], run[-1][0], len(run), len({u for _, u, _ in run}), sum(r for *_, r in run) / len(run)))
    assert want and bag(bursts.product_review_bursts(reviews_df(spark, rows), gap).collect()) == bag(want)


def _month(ts):
    return dt.datetime.fromtimestamp(ts, dt.timezone.utc).date().replace(day=1)

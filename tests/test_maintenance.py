"""Upserting messages into the review table and incremental user statistics."""

import datetime as dt

from starlens.plans import maintenance
from starlens.sources import snapshots
from tests.helpers import bag, reviews_df

EVENT_DDL = "event_id bigint, product_id string, user_id string, rating double, ts bigint, arrived timestamp"


def _t(minutes):
    return dt.datetime(2018, 12, 1, 0, 0) + dt.timedelta(minutes=minutes)


def _events(spark):
    # Made-up review messages: event 1 is delivered twice; events 2 and 3
    # share a key, the later arrival wins; event 4 is a new review.
    return spark.createDataFrame(
        [
            (1, "P1", "U1", 2.0, 100, _t(1)),
            (1, "P1", "U1", 2.0, 100, _t(9)),
            (2, "P2", "U1", 3.0, 200, _t(2)),
            (3, "P2", "U1", 1.0, 200, _t(5)),
            (4, "P9", "U3", 5.0, 300, _t(3)),
        ],
        EVENT_DDL,
    )


def test_merge_replaces_and_adds(spark, scratch):
    reviews = reviews_df(spark, [("P1", "U1", 5.0, 100), ("P1", "U1", 5.0, 100), ("P2", "U1", 4.0, 200), ("P3", "U2", 4.0, None)])
    root = f"{scratch}/reviews"
    maintenance.create_review_table(reviews, root)
    first = bag(maintenance.merge_events_into_table(spark, root, _events(spark)).collect())
    assert first == bag([("P3", "U2", 4.0, None, None), ("P1", "U1", 2.0, 100, 1), ("P2", "U1", 1.0, 200, 3), ("P9", "U3", 5.0, 300, 4)])
    second = bag(maintenance.merge_events_into_table(spark, root, _events(spark)).collect())
    assert second == first
    assert snapshots.committed_versions(spark, root) == [1, 2, 3]


def test_later_batches_keep_earlier_messages(spark, scratch):
    root = f"{scratch}/reviews"
    maintenance.create_review_table(reviews_df(spark, [("P1", "U1", 5.0, 100), ("P3", "U2", 4.0, None)]), root)
    maintenance.merge_events_into_table(spark, root, _events(spark))
    # Made-up messages: a review of another key, and old messages delivered again.
    later = [(7, "P7", "U7", 3.0, 700, _t(20)), (2, "P2", "U1", 3.0, 200, _t(30)), (3, "P2", "U1", 1.0, 200, _t(31))]
    merged = maintenance.merge_events_into_table(spark, root, spark.createDataFrame(later, EVENT_DDL))
    assert bag(merged.collect()) == bag(
        [("P3", "U2", 4.0, None, None), ("P1", "U1", 2.0, 100, 1), ("P2", "U1", 1.0, 200, 3)]
        + [("P9", "U3", 5.0, 300, 4), ("P7", "U7", 3.0, 700, 7)]
    )


def test_merge_rewrites_only_the_spans_of_new_messages(spark, scratch):
    month = 30 * 86400
    far = [-(2**63), -5, 2**62, 2**63 - 1]
    # Made-up reviews over several months, with odd timestamps and one without any.
    rows = [("P%d" % k, "U1", 3.0, k * month) for k in range(6)] + [("P9", "U9", 1.0, ts) for ts in (*far, None)]
    root = f"{scratch}/reviews"
    maintenance.create_review_table(reviews_df(spark, rows), root)
    batch = [(1, "P2", "U1", 5.0, 2 * month, _t(1)), (2, "P9", "U9", 4.0, far[0], _t(2)), (3, "P0", "U0", 4.0, None, _t(3))]
    merged = maintenance.merge_events_into_table(spark, root, spark.createDataFrame(batch, EVENT_DDL))
    kept = [(*r, None) for r in rows if r[3] not in (2 * month, far[0])]
    assert bag(merged.collect()) == bag([*kept, ("P2", "U1", 5.0, 2 * month, 1), ("P9", "U9", 4.0, far[0], 2)])
    assert set(snapshots.newest_parts(spark, root, [2])) == {"span=2", "span=-1"}


def test_an_interrupted_merge_is_done_again(spark, scratch):
    root = f"{scratch}/reviews"
    maintenance.create_review_table(reviews_df(spark, [("P1", "U1", 5.0, 100)]), root)
    # A version whose message ids were never written.
    columns = "product_id string, user_id string, rating double, ts bigint, event_id bigint, arrived timestamp, span int"
    lost = spark.createDataFrame([("P1", "U1", 0.0, 100, 1, None, 0)], columns)
    lost.write.partitionBy("span").parquet(snapshots.version_path(root, 2))
    assert bag(maintenance.read_review_table(spark, root).collect()) == bag([("P1", "U1", 5.0, 100, None)])
    merged = maintenance.merge_events_into_table(spark, root, _events(spark))
    assert bag(merged.collect()) == bag([("P1", "U1", 2.0, 100, 1), ("P2", "U1", 1.0, 200, 3), ("P9", "U3", 5.0, 300, 4)])


def test_user_stats_count_each_event_once(spark, scratch):
    reviews = reviews_df(spark, [("P1", "U1", 5.0, 100), ("P1", "U1", 5.0, 100), ("P5", "U2", 1.0, 7)])
    store = maintenance.UserStatsStore(spark, f"{scratch}/stats")
    store.initialize(reviews)
    assert store.apply(_events(spark)) == 4
    assert store.apply(_events(spark)) == 0
    got = {r.user_id: (r.n_reviews, r.rating_sum) for r in store.read().collect()}
    assert got == {"U1": (5, 16.0), "U2": (1, 1.0), "U3": (1, 5.0)}


def test_merge_handles_heavily_copied_rows(spark):
    # Made-up reviews: one review copied many times, half of all rows.
    base = [("P1", "U1", 5.0, 100)] * 40 + [("P%d" % i, "U2", 3.0, i) for i in range(40)] + [("P9", "U4", 1.0, None)]
    events = spark.createDataFrame([(1, "P1", "U1", 2.0, 100, _t(1)), (2, "P3", "U2", 4.0, 3, _t(2))], EVENT_DDL)
    merged = maintenance.merge_events_into_reviews(reviews_df(spark, base), events).collect()
    assert sum(1 for r in merged if r.user_id == "U1") == 1
    assert sum(1 for r in merged if r.user_id == "U2") == 40
    assert any(r.ts is None for r in merged)

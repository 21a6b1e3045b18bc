"""Streaming jobs: exactly-once landing across restarts, live statistics, hourly counts."""

import datetime as dt
import json
from pathlib import Path

import pytest

from starlens.sources import snapshots
from starlens.streaming import events, lines
from tests.helpers import bag

EVENT_DDL = "event_id bigint, product_id string, user_id string, rating double, ts bigint, arrived timestamp"
HOUR = 1543622400  # 2018-12-01T00:00:00Z


def _at(seconds):
    return dt.datetime.fromtimestamp(HOUR + seconds, dt.timezone.utc).replace(tzinfo=None)


# Made-up review messages in arrival order, split into two deliveries.
FIRST = [
    (1, "P1", "U1", 4.0, HOUR + 10, _at(20)),
    (2, "P2", "U1", 2.0, HOUR + 30, _at(40)),
    (1, "P1", "U1", 4.0, HOUR + 10, _at(50)),  # redelivered within the same file
    (3, "P1", "U2", 5.0, HOUR + 3600, _at(3700)),
]
SECOND = [
    (2, "P2", "U1", 2.0, HOUR + 30, _at(4000)),  # redelivered in a later file
    (4, "P3", "U2", 1.0, HOUR + 60, _at(4 * 3600)),  # arrives after its hour's lateness allowance
    (5, "P3", "U3", 3.0, HOUR + 7300, _at(7400)),
    (6, "P1", "U3", 5.0, HOUR + 20000, _at(20010)),
]


def _deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, EVENT_DDL).coalesce(1).write.parquet(f"{folder}/{name}")


def _hour(k):
    return dt.datetime.fromtimestamp(HOUR + 3600 * k, dt.timezone.utc).replace(tzinfo=None)


def _run(queries):
    for q in queries:
        q.awaitTermination()


def test_landing_survives_a_restart(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    _deliver(spark, landing, "a", FIRST)
    _run([events.land_review_events(events.read_event_stream(spark, f"{landing}/*", 1), table, ckpt)])
    _deliver(spark, landing, "b", SECOND)
    _run([events.land_review_events(events.read_event_stream(spark, f"{landing}/*", 1), table, ckpt)])
    landed = events.read_landed_events(spark, table).collect()
    assert sorted(r.event_id for r in landed) == [1, 2, 3, 4, 5, 6]
    by_id = {r.event_id: r for r in landed}
    assert by_id[1].arrived == _at(20) and by_id[2].arrived == _at(40)


def test_state_has_a_few_partitions_for_each_core(spark, scratch):
    setting = "spark.sql.shuffle.partitions"
    configured = spark.conf.get(setting)
    most = max(events.LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    _deliver(spark, f"{scratch}/in", "a", FIRST)
    try:
        for n in (10 * most, 3):
            spark.conf.set(setting, n)
            _run([events.land_review_events(events.read_event_stream(spark, f"{scratch}/in/*"), f"{scratch}/t{n}", f"{scratch}/c{n}")])
            assert spark.conf.get(setting) == str(n)
            assert len([p for p in Path(f"{scratch}/c{n}/state/0").iterdir() if p.name.isdigit()]) == min(n, most)
    finally:
        spark.conf.set(setting, configured)


def test_state_is_kept_on_disk_unless_the_session_names_a_store(spark, scratch):
    setting = "spark.sql.streaming.stateStore.providerClass"
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    _deliver(spark, f"{scratch}/in", "a", FIRST)

    def store_of_a_run(name):
        _run([events.land_review_events(events.read_event_stream(spark, f"{scratch}/in/*"), f"{scratch}/{name}", f"{scratch}/ckpt-{name}")])
        return json.loads(Path(f"{scratch}/ckpt-{name}/offsets/0").read_text().splitlines()[1])["conf"][setting]

    assert store_of_a_run("default").endswith(".RocksDBStateStoreProvider")
    assert spark.conf.get(setting, None) is None
    try:
        spark.conf.set(setting, in_memory)
        assert store_of_a_run("named") == in_memory
        assert spark.conf.get(setting) == in_memory
    finally:
        spark.conf.unset(setting)


def test_user_stats_and_top_products(spark, scratch):
    landing = f"{scratch}/in"
    _deliver(spark, landing, "a", FIRST)
    _deliver(spark, landing, "b", SECOND)
    _run([events.land_review_events(events.read_event_stream(spark, f"{landing}/*", 1), f"{scratch}/landed", f"{scratch}/c0")])
    landed = events.read_landed_stream(spark, f"{scratch}/landed", 1)
    _run([events.stream_user_rating_stats(landed, f"{scratch}/stats", f"{scratch}/c1")])
    got = {r.user_id: (r.n_reviews, r.rating_sum) for r in events.read_user_rating_stats(spark, f"{scratch}/stats").collect()}
    assert got == {"U1": (2, 6.0), "U2": (2, 6.0), "U3": (2, 8.0)}
    stream = events.read_event_stream(spark, f"{landing}/*", 1)
    _run([events.stream_top_rated_products(stream, f"{scratch}/t", f"{scratch}/top", f"{scratch}/c2", t=2)])
    top = [(r.product_id, r.max_norm_rating) for r in events.read_published_top(spark, f"{scratch}/top").collect()]
    assert top == [("P1", 2.0), ("P2", -1.0)]


@pytest.mark.parametrize("files, stop", [(1, False), (None, False), (1, True)])
def test_hourly_counts_do_not_depend_on_batches(spark, scratch, files, stop):
    landing, out = f"{scratch}/in", f"{scratch}/hourly"

    def count():
        stream = events.read_event_stream(spark, f"{landing}/*", files)
        _run([events.stream_hourly_review_counts(stream, f"{scratch}/landed", out, f"{scratch}/ckpt")])

    # Made up: a message whose time lies far ahead closes no hour.
    ahead = (9, "P1", "U9", 1.0, HOUR + 10**7, _at(45))
    in_order = sorted([*FIRST, *SECOND, ahead], key=lambda row: row[-1])
    for k in range(0, len(in_order), 3):
        _deliver(spark, landing, f"part{k}", in_order[k : k + 3])
        if stop:
            count()
    count()
    final = [(_hour(0), 2, 1, 3.0), (_hour(1), 1, 1, 5.0), (_hour(2), 1, 1, 3.0)]
    still_open = [(_hour(5), 1, 1, 5.0), (_hour(10**7 // 3600), 1, 1, 1.0)]
    assert bag(events.read_hourly_review_counts(spark, out).collect()) == bag(final)
    assert bag(events.read_hourly_review_counts(spark, out, ended=True).collect()) == bag(final + still_open)
    assert [r.event_id for r in spark.read.parquet(f"{out}/late").collect()] == [4]
    if not stop:
        assert len(snapshots.committed_versions(spark, f"{out}/open")) <= 2


def test_line_files_are_ingested_once(spark, scratch):
    watched = f"{scratch}/watched"
    # Made-up export lines, one of them malformed.
    spark.createDataFrame([("P1,U1,4.0,1",), ("P1,U1,4.0,1",), ("bad line",)], "value string").coalesce(1).write.text(f"{watched}/a")
    q = lines.stream_ingest_review_lines(lines.read_line_stream(spark, f"{watched}/*", 1), f"{scratch}/t", f"{scratch}/ck")
    q.awaitTermination()
    spark.createDataFrame([("P2,U2,5,2",)], "value string").coalesce(1).write.text(f"{watched}/b")
    q = lines.stream_ingest_review_lines(lines.read_line_stream(spark, f"{watched}/*", 1), f"{scratch}/t", f"{scratch}/ck")
    q.awaitTermination()
    got = bag(lines.read_streamed_reviews(spark, f"{scratch}/t").collect())
    assert got == bag([("P1", "U1", 4.0, 1), ("P1", "U1", 4.0, 1), ("P2", "U2", 5.0, 2)])
    assert [r.reason for r in lines.read_streamed_quarantine(spark, f"{scratch}/t").collect()] == ["too_few_fields"]


def test_earliest_copy_wins_when_copies_differ(spark, scratch):
    landing = f"{scratch}/in"
    # Made-up messages: event 7 is delivered twice with different payloads.
    _deliver(spark, landing, "a", [(7, "P1", "U1", 5.0, HOUR + 5, _at(10)), (7, "P2", "U2", 1.0, HOUR + 7200, _at(30))])
    _deliver(spark, landing, "b", [(7, "P3", "U3", 2.0, HOUR + 9000, _at(9100)), (8, "P1", "U2", 3.0, HOUR + 60, _at(70))])
    _run([events.land_review_events(events.read_event_stream(spark, f"{landing}/*", 1), f"{scratch}/landed", f"{scratch}/c0")])
    landed = {r.event_id: (r.user_id, r.rating) for r in events.read_landed_events(spark, f"{scratch}/landed").collect()}
    assert landed == {7: ("U1", 5.0), 8: ("U2", 3.0)}
    stream = events.read_landed_stream(spark, f"{scratch}/landed", 1)
    _run([events.stream_user_rating_stats(stream, f"{scratch}/stats", f"{scratch}/c1")])
    stats = {r.user_id: (r.n_reviews, r.rating_sum) for r in events.read_user_rating_stats(spark, f"{scratch}/stats").collect()}
    assert stats == {"U1": (1, 5.0), "U2": (1, 3.0)}

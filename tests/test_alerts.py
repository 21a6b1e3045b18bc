"""Rating alerts: raised, withdrawn and the same for any batches and restarts."""

import datetime as dt

import pytest

from starlens.streaming import alerts, events
from tests.helpers import bag, duck, reviews_df

EVENT_DDL = "event_id bigint, product_id string, user_id string, rating double, ts bigint, arrived timestamp"
NOON = 1543665600  # 2018-12-01T12:00:00Z


def _message(event, product, rating, at, ts=NOON):
    return (event, product, f"U{event}", rating, ts, dt.datetime(2018, 12, 1) + dt.timedelta(seconds=at))


# Made-up messages.  P1 and P2 have a record of 4.0; the fifth message on each makes a day count.
MESSAGES = [
    *[_message(k, "P1", 3.0, k) for k in range(4)],
    _message(10, "P1", 5.0, 20),
    *[_message(20 + k, "P2", 3.5, 30 + k) for k in range(5)],
    *[_message(30 + k, "NEW", 1.0, 40 + k) for k in range(5)],
    _message(20, "P2", 1.0, 60),  # a later copy of an event, which doesn't count
    _message(10, "P1", 1.0, 15),  # an earlier copy that turns up late: P1 falls to 2.6
    _message(24, "P3", 5.0, 31),  # an earlier copy of another product: P2 has four messages left
    _message(40, "P2", 3.0, 90, ts=NOON + 86400),
    _message(41, "P2", 3.0, 91, ts=-1),
]
FINAL = [("P1", dt.date(2018, 12, 1), 5, 2.6, 4.0)]


def _run(spark, scratch):
    stream = events.read_event_stream(spark, f"{scratch}/in/*", 1)
    alerts.stream_product_rating_alerts(stream, f"{scratch}/records", f"{scratch}/alerts", f"{scratch}/ckpt").awaitTermination()
    return bag(alerts.read_product_rating_alerts(spark, f"{scratch}/alerts").collect())


@pytest.mark.parametrize("size", [100, 7])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, scratch, size):
    records = [(p, "U", r, 1) for p in ("P1", "P2", "P3") for r in (3.0, 5.0)]
    alerts.write_product_records(reviews_df(spark, records), f"{scratch}/records")
    seen = []
    for k in range(0, len(MESSAGES), size):
        spark.createDataFrame(MESSAGES[k : k + size], EVENT_DDL).coalesce(1).write.parquet(f"{scratch}/in/part{k}")
        seen.append(_run(spark, scratch))
    assert seen[-1] == bag(FINAL)
    if size == 7:  # P2 is raised at exactly 0.5 below its record, and withdrawn later
        day = dt.date(2018, 12, 1)
        first = ("P1", day, 5, 3.4, 4.0)
        assert seen[:2] == [bag([first]), bag([first, ("P2", day, 5, 3.5, 4.0)])]


def test_alerts_of_the_odd_tables(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    alerts.write_product_records(spark.read.parquet(f"{tables}/reviews.parquet"), f"{scratch}/records")
    spark.read.parquet(f"{tables}/review_events.parquet").repartition(3).write.parquet(f"{scratch}/in/all")
    assert _run(spark, scratch) == bag(duck(tables).execute(alerts.PRODUCT_RATING_ALERTS_SQL).fetchall())

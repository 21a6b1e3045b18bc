"""Small helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb

REVIEW_DDL = "product_id string, user_id string, rating double, ts bigint"


def reviews_df(spark, rows):
    return spark.createDataFrame(rows, REVIEW_DDL)


def csv_reviews(spark, text: str):
    rows = []
    for line in text.strip().splitlines():
        p, u, r, t = line.split(",")
        rows.append((p, u, float(r), int(t)))
    return reviews_df(spark, rows)


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(records, digits=9):
    return sorted((tuple(norm(x, digits) for x in r) for r in records), key=repr)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("reviews", "review_lines", "review_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con

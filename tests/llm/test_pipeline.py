"""The corpus pipeline, stage by stage."""

from collections import Counter

import pytest

import corpus_pipeline

# The extra columns have names that a stage might use itself.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _id int, _copies string, copies int, document int"


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counts = [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, tables).cache()
        counts.append(out.count())
        if k < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
            docs = out
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert out.agg({"length": "sum"}).first()[0] > 0


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: copies, near copies, nulls in every column, a repeated row and a repeated id."""

    def prose(seed: int) -> str:
        return " ".join(f"w{seed}x{k}" for k in range(80))

    texts = {1: prose(1), 2: prose(1).upper(), 3: prose(2), 4: prose(2) + " more", 5: prose(3), 6: None, 7: "", 8: "short"}
    rows = [(i, t, "en", "s" if i % 2 else None, 1, 7, "x", 9, None) for i, t in texts.items()]
    rows += [rows[4], (5, prose(4), *rows[4][2:]), (None, prose(5), *[None] * 7), (None, prose(1), *[None] * 7)]
    return spark.createDataFrame(rows, SCHEMA)


def _stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def _ids(df):
    return Counter(r["doc_id"] for r in df.collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1), (None, 0)], "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_quality_rules_judge_rows_by_themselves(spark, odd, folder):
    kept = _stage("quality rules")(spark, odd, folder)
    assert kept.columns == odd.columns
    assert _ids(kept) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 3, None: 2}


def test_duplicates_go_and_rows_without_id_stay(spark, odd, folder):
    exact = _stage("exact dedup")(spark, odd, folder)
    assert exact.columns == odd.columns
    assert _ids(exact) == {2: 1, 3: 1, 4: 1, 5: 3, 7: 1, 8: 1, None: 2}
    near = _stage("near dedup")(spark, odd, folder)
    assert near.columns == odd.columns
    assert {1, 5, None} <= set(_ids(near)) and 2 not in _ids(near)


def test_the_mix_repeats_whole_rows(spark, odd, folder):
    mixed = _stage("source mix")(spark, odd, folder)
    assert mixed.columns == odd.columns
    assert set(map(tuple, mixed.collect())) <= set(map(tuple, odd.collect()))


def test_every_stage_takes_an_empty_table(spark, odd, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), folder).count() == 0

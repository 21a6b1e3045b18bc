"""The flagship's physical plan: no Python, no user-partitioned window, pruned scans."""

from starlens.operators.ranking import top_rated_products
from starlens.sources.tables import read_reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, data_dir):
    df = top_rated_products(read_reviews(spark, f"{data_dir}/sf0.001"), 10)
    plan = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan
    assert "ts:bigint" not in plan
    assert "ReadSchema: struct<product_id:string,user_id:string,rating:double>" in plan


def test_window_strategy_plan_has_no_join(spark, data_dir):
    df = top_rated_products(read_reviews(spark, f"{data_dir}/sf0.001"), 10, strategy="window")
    plan = _plan(df)
    assert "Join" not in plan and "rangepartitioning" not in plan
    assert "Window" in plan


def test_balanced_plan_computes_user_totals_once(spark, data_dir):
    # A high threshold leaves rows on both the broadcast and the shuffle branch.
    df = top_rated_products(read_reviews(spark, f"{data_dir}/sf0.001"), 10, hot_fraction=0.01)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final

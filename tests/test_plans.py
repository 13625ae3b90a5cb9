"""Plan shape: filters and column pruning reach the scan, no Python UDF runs
in the hot path, and the turnover report never joins one fact table to the
other."""

from __future__ import annotations

import pytest

from procurelake import jobs
from procurelake.operators.cleaning import frequent_keys, keep_first_of_many


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(jobs.EQUIVALENT_SQL))
def test_no_python_udf(spark, sf001, name):
    if name.startswith(("etl_", "export_", "publish_", "reload_", "streaming_", "incremental_", "orders_upsert")):
        pytest.skip("runs jobs while building its result")
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_turnover_joins_only_aggregates(spark, sf001):
    df = jobs.inventory_turnover(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # Both facts are aggregated per product before any join.
    assert optimized.count("Aggregate [product_id") >= 2


def scanned_columns(text: str, feed: str) -> set[str]:
    """Column names a plan's Parquet scan of ``feed`` reads."""
    # Split by scan node, not by line: pushed filters may print characters
    # (such as the white-space set of trim) that break lines.
    for chunk in text.split("FileScan parquet [")[1:]:
        location = chunk.split("Location:", 1)[1].split("]", 1)[0] if "Location:" in chunk else ""
        if f"/{feed}.parquet" in location:
            listed = chunk.split("]", 1)[0]
            return {c.split("#")[0] for c in listed.split(",")}
    raise AssertionError(f"no scan of {feed}")


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.critical_delayed_orders(spark, sf001))
    orders = scanned_columns(text, "purchase_orders")
    assert {"order_id", "ingest_seq", "expected_date", "actual_date", "status"} <= orders
    assert not orders & {"freight_cost", "carrier", "received_at"}
    assert scanned_columns(text, "suppliers") == {"supplier_id", "supplier_name", "ingest_seq"}


@pytest.mark.parametrize("name", sorted(jobs.EQUIVALENT_SQL))
def test_no_cross_join(spark, sf001, name):
    if name.startswith(("etl_", "export_", "publish_", "reload_", "streaming_", "incremental_", "orders_upsert")):
        pytest.skip("runs jobs while building its result")
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_orders_are_not_sorted_before_their_shuffle(spark, tmp_dir):
    """The sort that finds each order's first row comes after the shuffle, in small
    parts; a whole scan task of order rows may not fit in memory."""
    rows = spark.range(1000).selectExpr("concat('ord', id % 900) AS order_id", "id AS ingest_seq")
    rows.write.parquet(f"{tmp_dir}/orders")
    firsts = keep_first_of_many(spark.read.parquet(f"{tmp_dir}/orders"), "order_id")
    assert firsts.count() == 900
    firsts.collect()
    steps = plan_text(firsts).split("== Initial Plan ==")[0].splitlines()
    sorts = [i for i, step in enumerate(steps) if "- Sort [" in step or ") Sort [" in step]
    assert sorts
    for i in sorts:
        below = next(s for s in steps[i:] if any(w in s for w in ("Exchange", "FileScan", "EmptyRelation")))
        assert "FileScan" not in below


def test_frequent_keys_are_cut_down_before_the_shuffle(spark):
    """A key with many rows, a null key and single rows each keep their first row."""
    rows = spark.range(1000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'often' WHEN 2 THEN concat('once', id) END AS order_id", "1000 - id AS ingest_seq"
    )
    assert {r[0] for r in frequent_keys(rows, "order_id", 100).collect()} == {"often", ""}
    firsts = {r.order_id: r.ingest_seq for r in keep_first_of_many(rows, "order_id", 100).collect()}
    assert len(firsts) == 335 and firsts["often"] == 1 and firsts[None] == 3 and firsts["once998"] == 2

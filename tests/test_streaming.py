"""Streams, upserts and the incremental refresh: the final tables equal the
batch definitions however the feed is cut into batches, and a restart from
saved progress neither loses nor doubles anything."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from procurelake import jobs
from procurelake.plans import incremental, upsert
from procurelake.sources.feeds import read_feed
from procurelake.streaming import order_streams
from tests.helpers import duck, duck_rows, same_multiset, spark_rows

N_FILES = 4


def split_feed(spark, src: str, name: str, dst_root: str, order_col: str) -> list[str]:
    """Copy one feed into ``N_FILES`` files of consecutive ``order_col`` ranges,
    as a feed that arrives over time would be stored."""
    df = read_feed(spark, src, name)
    staged = f"{dst_root}/_staged_{name}"
    df.repartitionByRange(N_FILES, order_col).sortWithinPartitions(order_col).write.mode("overwrite").parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return [f"{staged}/{f}" for f in files]


def arrive(files: list[str], feed_dir: str) -> None:
    """Deliver files in order; the file source takes files by modification
    time, so each later file gets a later one."""
    os.makedirs(feed_dir, exist_ok=True)
    for i, f in enumerate(files):
        dst = f"{feed_dir}/part-{i:05d}.parquet"
        if not os.path.exists(dst):
            shutil.copy(f, dst)
            os.utime(dst, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


@pytest.fixture()
def split_orders(spark, sf001, tmp_dir):
    files = split_feed(spark, sf001, "purchase_orders", tmp_dir, "ingest_seq")
    return tmp_dir, files


def test_orders_upsert_stream_survives_restart(spark, sf001, split_orders):
    root, files = split_orders
    data = f"{root}/feeds"
    work = f"{root}/work"
    arrive(files[:2], f"{data}/purchase_orders.parquet")
    order_streams.run_orders_upsert_stream(spark, data, work, max_files_per_trigger=1)
    arrive(files, f"{data}/purchase_orders.parquet")
    got = order_streams.run_orders_upsert_stream(spark, data, work, max_files_per_trigger=1)
    con = duck(sf001)
    assert same_multiset(spark_rows(got), duck_rows(con, jobs.ORDERS_UPSERT_LATEST_SQL))


def test_upsert_is_order_free_and_replay_safe(spark, sf001, tmp_dir):
    feed = read_feed(spark, sf001, "purchase_orders")
    target = f"{tmp_dir}/orders"
    halves = [feed.where(F.col("ingest_seq") % 2 == k) for k in (1, 0)]
    for part in halves + halves[:1]:
        upsert.upsert_orders(spark, target, part)
    got = upsert.read_orders(spark, target)
    con = duck(sf001)
    assert same_multiset(spark_rows(got), duck_rows(con, jobs.ORDERS_UPSERT_LATEST_SQL))


def test_a_stopped_merge_leaves_the_table_and_a_small_batch_rewrites_little(spark, sf001, tmp_dir, monkeypatch):
    feed = read_feed(spark, sf001, "purchase_orders")
    target = f"{tmp_dir}/orders"
    monkeypatch.setattr(upsert, "FAN_IN", 3)
    batches = [feed.where(F.col("ingest_seq") % 5 == k) for k in range(5)]
    upsert.upsert_orders(spark, target, batches[0])
    for batch in batches[1:]:
        before, rows = upsert.table_parts(spark, target), upsert.read_orders(spark, target).count()
        for step in ("_write_part", "_read_parts"):
            with monkeypatch.context() as stop:
                stop.setattr(upsert, step, lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    upsert.upsert_orders(spark, target, batch)
        with monkeypatch.context() as stop:
            stop.setattr(upsert.sinks, "switch_pointer", lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                upsert.upsert_orders(spark, target, batch)
        assert upsert.table_parts(spark, target) == before
        assert upsert.read_orders(spark, target).count() == rows
        upsert.upsert_orders(spark, target, batch)
    # Three parts were combined into one of the next level; later batches left it alone.
    assert [p.split("-")[1] for p in upsert.table_parts(spark, target)] == ["1", "0", "0"]
    got = upsert.read_orders(spark, target)
    assert same_multiset(spark_rows(got), duck_rows(duck(sf001), jobs.ORDERS_UPSERT_LATEST_SQL))


@pytest.mark.parametrize("name", [
    "orders_upsert_latest", "streaming_orders_upsert", "streaming_delivery_kpis", "streaming_critical_alerts",
    "streaming_stock_positions", "incremental_kpi_refresh",
])
def test_a_second_call_takes_up_nothing_twice(spark, sf001, name):
    work = f"{spark.conf.get('spark.checkpoint.dir')}"
    job = getattr(jobs, name)
    first = spark_rows(job(spark, sf001))

    def saved() -> set[str]:
        files = {os.path.join(d, f) for d, _, found in os.walk(work) for f in found}
        return {f for f in files if "level-" not in f and "/_checkpoint" not in f}

    before = saved()
    again = spark_rows(job(spark, sf001))
    assert saved() == before
    assert same_multiset(again, first)
    assert same_multiset(again, duck_rows(duck(sf001), jobs.EQUIVALENT_SQL[name]))


def test_order_kpi_stream_in_batches_with_restart(spark, sf001, split_orders):
    root, files = split_orders
    data, work = f"{root}/feeds", f"{root}/work"
    arrive(files[:1], f"{data}/purchase_orders.parquet")
    order_streams.run_order_kpi_stream(spark, data, work, max_files_per_trigger=1)
    arrive(files, f"{data}/purchase_orders.parquet")
    order_streams.run_order_kpi_stream(spark, data, work, max_files_per_trigger=1)
    con = duck(sf001)
    got = order_streams.delivery_kpis_from_parts(spark, work)
    assert same_multiset(spark_rows(got), duck_rows(con, jobs.STREAMING_DELIVERY_KPIS_SQL))
    suppliers = jobs.clean_suppliers(spark, sf001)
    from procurelake.operators.enrichment import flag_suppliers

    got_s = order_streams.supplier_kpis_from_parts(spark, work, flag_suppliers(suppliers))
    assert same_multiset(spark_rows(got_s), duck_rows(con, jobs.STREAMING_SUPPLIER_KPIS_SQL))
    late = order_streams.late_rows(spark, work)
    raw = read_feed(spark, sf001, "purchase_orders")
    assert late.count() > 0 and set(late.columns) >= set(raw.columns)


def test_alert_stream_emits_each_order_once(spark, sf001, split_orders):
    root, files = split_orders
    data, work = f"{root}/feeds", f"{root}/work"
    arrive(files, f"{data}/purchase_orders.parquet")
    got = order_streams.run_alert_stream(spark, data, work, max_files_per_trigger=1)
    emitted = spark.read.parquet(f"{work}/alerts")
    assert emitted.count() == emitted.select("order_id").distinct().count()
    assert same_multiset(spark_rows(got), duck_rows(duck(sf001), jobs.STREAMING_CRITICAL_ALERTS_SQL))


@pytest.mark.parametrize("order", [[3, 2, 1, 0], [2, 0, 3, 1]])
def test_streams_take_files_in_any_order(spark, sf001, split_orders, order):
    root, files = split_orders
    data = f"{root}/feeds"
    arrive([files[i] for i in order], f"{data}/purchase_orders.parquet")
    con = duck(sf001)
    order_streams.run_order_kpi_stream(spark, data, f"{root}/kpis", max_files_per_trigger=1)
    got = order_streams.delivery_kpis_from_parts(spark, f"{root}/kpis")
    assert same_multiset(spark_rows(got), duck_rows(con, jobs.STREAMING_DELIVERY_KPIS_SQL))
    alerts = order_streams.run_alert_stream(spark, data, f"{root}/alerts", max_files_per_trigger=1)
    assert same_multiset(spark_rows(alerts), duck_rows(con, jobs.STREAMING_CRITICAL_ALERTS_SQL))


def test_stock_position_stream_ignores_older_rows(spark, sf001, tmp_dir):
    # Arrive newest-first, so older rows come after newer ones.
    files = split_feed(spark, sf001, "inventory", tmp_dir, "last_updated")[::-1]
    data, work = f"{tmp_dir}/feeds", f"{tmp_dir}/work"
    arrive(files, f"{data}/inventory.parquet")
    got = order_streams.run_stock_position_stream(spark, data, work, max_files_per_trigger=1)
    assert same_multiset(spark_rows(got), duck_rows(duck(sf001), jobs.STREAMING_STOCK_POSITIONS_SQL))


def test_incremental_refresh_matches_batch_and_tolerates_redo(spark, sf001, tmp_dir):
    feed = read_feed(spark, sf001, "purchase_orders")
    mid = feed.agg(F.max("ingest_seq")).first()[0] // 2
    stopped = incremental.refresh(spark, sf001, tmp_dir, upto_seq=mid, commit=False)
    redone = incremental.refresh(spark, sf001, tmp_dir, upto_seq=mid)
    assert redone["run"] == stopped["run"] == 1
    incremental.refresh(spark, sf001, tmp_dir)
    nothing = incremental.refresh(spark, sf001, tmp_dir)
    assert nothing["months"] == 0
    got = incremental.read_kpis(spark, tmp_dir)
    assert same_multiset(spark_rows(got), duck_rows(duck(sf001), jobs.DELIVERY_KPIS_SQL))

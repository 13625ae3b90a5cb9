"""Sinks and the batch job: CSV round trips, Parquet partitioning, run
publication with an atomic switch, dry runs and restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procurelake import jobs
from procurelake.operators.star_schema import STAR_TABLES, write_star_schema
from procurelake.plans import pipeline
from procurelake.plans.curation import CURATED_ORDER
from procurelake.sources import sinks
from procurelake.sources.feeds import MissingSourceError, UnknownSourceError, read_feed, read_source_typed
from tests.helpers import duck, duck_rows, same_multiset, spark_rows


def test_csv_round_trip_keeps_quotes_spaces_and_nulls(spark, tmp_dir):
    # Made-up order rows with awkward text for the CSV dialect.
    rows = [
        ("ORD1", ' say "hi", then go ', dt.datetime(2024, 1, 2, 3, 4, 5), Decimal("1.50"), True),
        ("ORD2", None, None, None, None),
        ("ORD3", "line\nbreak", dt.datetime(2024, 1, 2), Decimal("-0.01"), False),
        ("ORD4", "", dt.datetime(2024, 5, 6), Decimal("0.00"), True),
    ]
    schema = "order_id string, status string, order_date timestamp_ntz, unit_price decimal(10,2), is_on_time boolean"
    df = spark.createDataFrame(rows, schema)
    sinks.export_csv({"t": df}, tmp_dir, names=("t",))
    sinks.export_csv({"t": df}, tmp_dir, names=("t",))
    back = spark.read.schema(schema).options(**sinks.CSV_READ_OPTIONS).csv(f"{tmp_dir}/t")
    assert sorted(back.collect()) == sorted(df.collect())


def test_missing_export_reads_as_empty_typed_table(spark, tmp_dir):
    df = sinks.read_csv_export(spark, tmp_dir, "orders")
    assert df.count() == 0
    assert df.schema.simpleString().startswith("struct<order_id:string")


def test_unknown_and_missing_sources_raise(spark, tmp_dir):
    with pytest.raises(UnknownSourceError):
        read_feed(spark, tmp_dir, "shipments")
    with pytest.raises(MissingSourceError, match="purchase_orders"):
        read_feed(spark, tmp_dir, "purchase_orders")


def test_read_source_typed_keeps_every_row(spark, sf001):
    typed = read_source_typed(spark, sf001, "purchase_orders")
    raw = read_feed(spark, sf001, "purchase_orders")
    assert typed.count() == raw.count()
    assert dict(typed.dtypes)["order_date"] == "timestamp_ntz"
    assert dict(typed.dtypes)["unit_price"] == "decimal(10,2)"


def test_full_run_publishes_atomically_and_reruns_idempotently(spark, sf001, tmp_dir):
    con = duck(sf001)
    want = dict(duck_rows(con, jobs.ETL_FULL_RUN_SQL))
    first = pipeline.run_pipeline(spark, sf001, tmp_dir, csv_dir=f"{tmp_dir}/csv")
    assert {k: float(v) for k, v in first.counts.items()} == want
    assert sinks.current_run(spark, tmp_dir) == first.run_id
    before = {n: spark_rows(sinks.read_published(spark, tmp_dir, n)) for n in ("orders", "delivery_kpis")}

    with pytest.raises(pipeline.RunStopped):
        pipeline.run_pipeline(spark, sf001, tmp_dir, on_table_written=pipeline.stop_after(4))
    assert sinks.current_run(spark, tmp_dir) == first.run_id

    second = pipeline.run_pipeline(spark, sf001, tmp_dir)
    assert second.counts == first.counts
    for n, rows in before.items():
        assert same_multiset(spark_rows(sinks.read_published(spark, tmp_dir, n)), rows)
    # Orders are partitioned by year, with undated orders in the null partition.
    parts = os.listdir(f"{tmp_dir}/runs/{second.run_id}/orders")
    assert "order_year=__HIVE_DEFAULT_PARTITION__" in parts
    assert sorted(os.listdir(f"{tmp_dir}/csv")) == sorted(sinks.CSV_EXPORTS)


def test_dry_run_writes_nothing(spark, sf001, tmp_dir):
    counts, messages = pipeline.dry_run(spark, sf001)
    assert counts.count() == len(CURATED_ORDER)
    assert any("order_date" in m for m in messages)
    assert os.listdir(tmp_dir) == []


def test_catalog_publication_reads_back(spark, sf001):
    con = duck(sf001)
    got = spark_rows(jobs.publish_tables(spark, sf001))
    assert same_multiset(got, duck_rows(con, jobs.PUBLISH_TABLES_SQL))


@pytest.mark.parametrize("name", ["export_csv", "export_parquet", "reload_exports", "etl_restart_after_failure"])
def test_export_jobs_match_manifest(spark, sf001, name):
    con = duck(sf001)
    got = spark_rows(getattr(jobs, name)(spark, sf001))
    assert same_multiset(got, duck_rows(con, jobs.EQUIVALENT_SQL[name]))


def test_star_schema_has_declared_tables(spark, sf001):
    rows = {r.table_name: (r.row_count, r.n_columns) for r in jobs.conform_star_schema(spark, sf001).collect()}
    assert set(rows) == {
        "dim_suppliers", "dim_products", "dim_warehouses", "fact_orders", "fact_inventory",
        "kpi_supplier_monthly", "kpi_delivery_monthly",
    }
    assert rows["fact_orders"][1] == 20


def test_star_schema_holds_the_declared_values(spark, tmp_dir):
    # Made-up rows; the second month's value has no room in decimal(14,2).
    months = "order_year int, order_month int, total_orders long, delivered long, delayed long, cancelled long, " \
        "avg_delay_days double, total_order_value decimal(31,2), delivery_rate double, cancellation_rate double"
    rows = [(2024, 1, 4, 2, 1, 1, 1.255, Decimal("10.50"), 0.5, 0.25), (2024, 2, 1, 1, 0, 0, None, Decimal("1e13"), 1.0, 0.0)]
    loaded_at = dt.datetime(2025, 1, 2, 3, 4, 5)
    tables = {source: spark.range(2).select(F.lit("K1").alias(key)) for source, key in (
        ("suppliers", "supplier_id"), ("products", "product_id"), ("warehouses", "warehouse_id"),
        ("orders", "order_id"), ("inventory", "batch_number"), ("supplier_kpis", "supplier_id"),
    )} | {"delivery_kpis": spark.createDataFrame(rows, months)}
    counts = {r.table_name: r for r in write_star_schema(tables, loaded_at, tmp_dir).collect()}
    assert {n: (r.row_count, r.n_unfit_rows) for n, r in counts.items()} == {
        n: (2, int(n == "kpi_delivery_monthly")) for n in STAR_TABLES
    }
    for name, (_, columns) in STAR_TABLES.items():
        assert spark.read.parquet(f"{tmp_dir}/{name}").dtypes == columns
    month = spark.read.parquet(f"{tmp_dir}/kpi_delivery_monthly").orderBy("order_month").collect()
    assert month[0].total_order_value == Decimal("10.50") and month[0].delivery_rate == Decimal("0.5000")
    assert month[1].total_order_value is None and month[1].total_orders == 1
    product = spark.read.parquet(f"{tmp_dir}/dim_products").first()
    assert (product.reorder_point, product.safety_stock, product.unit_cost, product.created_at) == (100, 50, None, loaded_at)


def test_sql_report_over_curated_tables(spark, sf001):
    df = jobs.run_sql_report(spark, sf001, "SELECT count(*) AS n FROM {orders} WHERE order_year = 2023")
    con = duck(sf001)
    want = duck_rows(con, jobs.CURATED_WITH + "SELECT count(*) FROM enrich_orders WHERE order_year = 2023")
    assert spark_rows(df) == want


def test_command_line_dry_run_and_run(spark, sf001, tmp_dir):
    from procurelake.cli import main

    dry = main(["run", "--feeds", sf001, "--dry-run"])
    assert dry["dry_run"] and set(dry["counts"]) == set(CURATED_ORDER)
    assert os.listdir(tmp_dir) == []
    done = main(["run", "--feeds", sf001, "--root", tmp_dir, "--csv", f"{tmp_dir}/csv"])
    assert done["counts"] == dry["counts"]
    assert sinks.current_run(spark, tmp_dir) == done["run_id"]


def test_published_tables_serve_the_current_run(spark, sf001, tmp_dir):
    result = pipeline.run_pipeline(spark, sf001, tmp_dir)
    tables = sinks.published_tables(spark, tmp_dir)
    assert {n: t.count() for n, t in tables.items()} == result.counts
    # A year filter on the published orders reads only that year's partition.
    plan = tables["orders"].where(F.col("order_year") == 2023)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan

"""Invariants: results do not depend on the number of shuffle partitions,
cleaning is idempotent, and a feed delivered as CSV reads back to the same
typed rows as its Parquet copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from procurelake import jobs
from procurelake.operators.cleaning import clean_orders
from procurelake.sources import sinks
from procurelake.sources.feeds import read_feed
from tests.helpers import same_multiset, spark_rows


@pytest.mark.parametrize("name", ["clean_orders", "supplier_kpis", "inventory_turnover", "duplicate_order_audit",
                                  "stock_position_latest", "supplier_product_clusters"])
def test_results_do_not_depend_on_partitioning(spark, odd, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(getattr(jobs, name)(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark_rows(getattr(jobs, name)(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_multiset(few, many)


def test_cleaning_twice_changes_nothing(spark, odd):
    once = jobs.clean_orders(spark, odd)
    # Feed the cleaned rows back in the raw layout (text dates, doubles).
    as_raw = once.select(
        "order_id", "supplier_id", "product_id",
        F.date_format("order_date", "yyyy-MM-dd HH:mm:ss").alias("order_date"),
        F.date_format("expected_date", "yyyy-MM-dd HH:mm:ss").alias("expected_date"),
        F.date_format("actual_date", "yyyy-MM-dd HH:mm:ss").alias("actual_date"),
        "quantity", F.col("unit_price").cast("double").alias("unit_price"),
        F.col("freight_cost").cast("double").alias("freight_cost"), "status", "carrier",
        F.lit(None).cast("timestamp_ntz").alias("received_at"), F.lit(1).cast("bigint").alias("ingest_seq"),
    )
    assert same_multiset(spark_rows(clean_orders(as_raw)), spark_rows(once))


@pytest.mark.parametrize("name", ["suppliers", "purchase_orders"])
def test_csv_feed_binds_columns_by_header_name(spark, odd, tmp_dir, name):
    parquet = read_feed(spark, odd, name)
    # The CSV delivery lists its columns in reverse order.
    shuffled = parquet.select(*reversed(parquet.columns))
    shuffled.write.mode("overwrite").options(**sinks.CSV_OPTIONS).csv(f"{tmp_dir}/{name}.csv")
    csv = read_feed(spark, tmp_dir, name, fmt="csv", nullValue="\u0001", multiLine="true")
    assert csv.columns == parquet.columns
    assert same_multiset(spark_rows(csv), spark_rows(parquet))


def test_delivery_totals_count_every_dated_order(spark, odd):
    orders = jobs.clean_orders(spark, odd)
    dated = orders.where(F.col("order_date").isNotNull()).count()
    total = jobs.delivery_kpis(spark, odd).agg(F.sum("total_orders")).first()[0]
    assert total == dated
    per_supplier = jobs.supplier_kpis(spark, odd).agg(F.sum("total_orders")).first()[0]
    assert per_supplier == orders.where(F.col("order_date").isNotNull() & F.col("supplier_id").isNotNull()).count()

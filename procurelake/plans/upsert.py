"""Keyed upserts into a Parquet table: the version with the highest rank wins.

A table is a set of parts that never change, named in its file ``CURRENT``. A
merge writes its batch as a new part and then replaces that file with a single
rename, so a merge that stops anywhere leaves the table as it was. Readers keep
the best row per key over all parts. As the best row wins in any order, batches
may be replayed or come out of order.

Every ``FAN_IN`` parts of a level are combined into one part of the next level. A
row is rewritten once per level, never with each batch. Replaced parts stay on disk
for readers that started before; parts that ``CURRENT`` does not name can be removed
when no such reader is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.operators.analytics import latest_per_key
from procurelake.operators.cleaning import ORDER_COLUMNS, typed_order_rows
from procurelake.sources import sinks

FAN_IN = 8
UPSERT_COLUMNS = ORDER_COLUMNS + ["received_at", "last_seq"]


def table_parts(spark: SparkSession, target: str) -> list[str]:
    """The parts that make up the table at ``target``; none before its first merge."""
    return (sinks.current_run(spark, target) or "").split()


def _read_parts(spark: SparkSession, target: str, parts: list[str]) -> DataFrame:
    schema = spark.read.parquet(f"{target}/{parts[0]}").schema
    return spark.read.schema(schema).parquet(*[f"{target}/{p}" for p in parts])


def _write_part(rows: DataFrame, target: str, level: int) -> str:
    part = f"level-{level}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{target}/{part}")
    return part


def merge_into(spark: SparkSession, target: str, updates: DataFrame, keys: list[str], order: list[Column]) -> None:
    """Upsert ``updates`` into the table at ``target``: per key the first row under
    ``order`` among the old and new rows is kept. Without updates the table stays
    as it is."""
    parts = table_parts(spark, target)
    new = _write_part(latest_per_key(updates, keys, order), target, 0)
    if parts and _read_parts(spark, target, [new]).isEmpty():
        return
    parts.append(new)
    level = 0
    while len(full := [p for p in parts if p.startswith(f"level-{level}-")]) >= FAN_IN:
        level += 1
        combined = _write_part(latest_per_key(_read_parts(spark, target, full), keys, order), target, level)
        parts = [p for p in parts if p not in full] + [combined]
    sinks.switch_pointer(spark, target, "\n".join(parts))


def read_target(spark: SparkSession, target: str, keys: list[str], order: list[Column]) -> DataFrame:
    """The table at ``target``, one row per key."""
    return latest_per_key(_read_parts(spark, target, table_parts(spark, target)), keys, order)


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """Each feed row cleaned as an order version, with its arrival time and
    sequence number."""
    return typed_order_rows(raw_orders).select(
        *ORDER_COLUMNS,
        F.col("received_at").cast("timestamp").alias("received_at"),
        F.col("ingest_seq").alias("last_seq"),
    )


def latest_first() -> list[Column]:
    """Version order of the orders table: largest ingest_seq first."""
    return [F.col("last_seq").desc()]


def upsert_orders(spark: SparkSession, target: str, raw_batch: DataFrame) -> None:
    """Merge one batch of feed rows into the curated orders table at ``target``."""
    merge_into(spark, target, order_versions(raw_batch), ["order_id"], latest_first())


def upsert_missing_orders(spark: SparkSession, target: str, raw_orders: DataFrame) -> None:
    """Merge the latest versions in a whole feed that the table does not hold yet."""
    latest = latest_per_key(order_versions(raw_orders), ["order_id"], latest_first())
    if table_parts(spark, target):
        held = read_orders(spark, target).select("order_id", F.col("last_seq").alias("held_seq"))
        known = (latest["order_id"].eqNullSafe(held["order_id"])) & (latest["last_seq"] <= held["held_seq"])
        latest = latest.join(held, known, "left_anti")
    merge_into(spark, target, latest, ["order_id"], latest_first())


def read_orders(spark: SparkSession, target: str) -> DataFrame:
    return read_target(spark, target, ["order_id"], latest_first()).select(*UPSERT_COLUMNS)

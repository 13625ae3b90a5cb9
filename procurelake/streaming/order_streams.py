"""Structured Streaming jobs over the raw feeds.

Each job reads a feed with ``readStream`` (new files of the feed folder become
micro-batches) and handles every micro-batch in ``foreachBatch`` with ordinary
batch operators. Progress is durable through the stream checkpoint; every
output a micro-batch writes is keyed by its batch id and overwritten when the
batch is replayed, so a restart from the checkpoint neither loses nor doubles
anything.

Keep-first (each order counts by its first version) is a keyed streaming
aggregation: Spark's state store holds, per order, the version with the
smallest ``ingest_seq`` seen, so each micro-batch looks up only the orders it
touches. Files may arrive in any order.

Outputs under the job's work folder:

- ``late_rows``: feed rows that arrived too late, raw columns (a file sink);
- ``first_versions/batch=<id>``: the first version so far of every order a batch
  touched; the KPI tables count the earliest of them per order;
- ``alerts/batch=<id>``: first critical alert per order.

The lateness allowance is a per-row rule (received more than seven days after
its own order date), not a stream watermark, so it does not depend on how the
feed is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions import normalise_id, parse_timestamp, round_half_even
from procurelake.operators.analytics import STOCK_POSITION_COLUMNS
from procurelake.operators.cleaning import clean_inventory, typed_order_rows
from procurelake.operators.enrichment import enrich_orders
from procurelake.operators.reports import OPEN_EXCLUDED
from procurelake.plans import upsert
from procurelake.sources.feeds import feed_path, is_single_file
from procurelake.sources.schemas import RAW_SCHEMAS

LATE_AFTER_DAYS = 7

DELIVERY_PARTS = (
    "order_year int, order_month int, total_orders bigint, delivered bigint, delayed bigint, "
    "cancelled bigint, delay_sum bigint, delay_n bigint, value_sum decimal(31,2)"
)
ALERT_SCHEMA = "order_id string, alert_seq bigint, supplier_id string, delay_days int, status string, batch bigint"
ALERT_COLUMNS = ["order_id", "alert_seq", "supplier_id", "delay_days", "status"]


def feed_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as a stream of its files: ``<root>/<name>.parquet`` may be a
    folder of part files (each new file a micro-batch) or a single file."""
    path = feed_path(root, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_single_file(spark, path):
        parent, _, base = path.rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_path(work: str, table: str, batch_id: int) -> str:
    return f"{work}/{table}/batch={batch_id}"


def _too_late(received: Column, order_date: Column) -> Column:
    return F.coalesce(received > order_date + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS"), F.lit(False))


def delivery_parts(orders: DataFrame) -> DataFrame:
    """Additive monthly delivery components of enriched orders."""
    status = F.col("status")
    return (
        orders.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull())
        .groupBy("order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(status == "Delivered").alias("delivered"),
            F.count_if(status == "Delayed").alias("delayed"),
            F.count_if(status == "Cancelled").alias("cancelled"),
            F.sum(F.col("delay_days").cast("bigint")).alias("delay_sum"),
            F.count("delay_days").alias("delay_n"),
            F.sum("order_value").cast("decimal(31,2)").alias("value_sum"),
        )
    )


def supplier_parts(orders: DataFrame) -> DataFrame:
    """Additive monthly per-supplier components of enriched orders."""
    return (
        orders.where(
            F.col("supplier_id").isNotNull() & F.col("order_year").isNotNull() & F.col("order_month").isNotNull()
        )
        .groupBy("supplier_id", "order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("order_value").cast("decimal(31,2)").alias("value_sum"),
            F.sum(F.col("delay_days").cast("bigint")).alias("delay_sum"),
            F.count("delay_days").alias("delay_n"),
            F.count_if("is_on_time").alias("on_time_orders"),
            F.count_if("is_delayed_critical").alias("critical_delays"),
            F.sum("freight_cost").cast("decimal(20,2)").alias("freight_sum"),
        )
    )


def first_versions(stream: DataFrame, key: str, seq: str) -> DataFrame:
    """Stateful aggregation over a stream: per ``key`` the row with the
    smallest ``seq`` so far (as struct ``_first``). Run in update mode, each micro-batch emits the keys it touched."""
    others = [c for c in stream.columns if c != key]
    return stream.groupBy(key).agg(F.min_by(F.struct(*others), seq).alias("_first"))


def order_kpi_batch(spark: SparkSession, work: str):
    """The micro-batch handler of the order KPI stream: writes the first version
    so far of every order the batch touched."""

    def handle(updated: DataFrame, batch_id: int) -> None:
        updated.select("order_id", "_first.*").write.mode("overwrite").parquet(
            _batch_path(work, "first_versions", batch_id)
        )

    return handle


def counted_orders(spark: SparkSession, work: str) -> DataFrame:
    """Every order by its first version over all batches, dated and not too late.
    Files may arrive in any order: a later batch can bring an earlier version,
    which then replaces the one counted before."""
    versions = spark.read.parquet(f"{work}/first_versions")
    others = [c for c in versions.columns if c not in ("order_id", "batch")]
    firsts = versions.groupBy("order_id").agg(F.min_by(F.struct(*others), "ingest_seq").alias("_first"))
    typed = typed_order_rows(firsts.select("order_id", "_first.*"), key_normalised=True)
    counted = typed.where(F.col("order_date").isNotNull() & ~_too_late(F.col("received_at"), F.col("order_date")))
    return enrich_orders(counted.drop("received_at", "ingest_seq"))


def run_order_kpi_stream(spark: SparkSession, data_dir: str, work: str, max_files_per_trigger: int | None = None) -> None:
    """Two queries over the order feed: a stateless one appends too-late rows
    to the late-rows table (an exactly-once file sink), and a stateful one
    keeps the first version per order and writes those each batch touched."""
    stream = feed_stream(spark, data_dir, "purchase_orders", max_files_per_trigger)
    late = stream.where(_too_late(F.col("received_at"), parse_timestamp("order_date")))
    (
        late.writeStream.format("parquet")
        .option("path", f"{work}/late_rows")
        .option("checkpointLocation", f"{work}/_checkpoint_late")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    keyed = stream.withColumn("order_id", normalise_id("order_id"))
    run_until_caught_up(
        first_versions(keyed, "order_id", "ingest_seq"), order_kpi_batch(spark, work), f"{work}/_checkpoint", "update"
    )


def _ratio4(num: Column, den: Column) -> Column:
    return round_half_even(F.try_divide(num.cast("double"), den.cast("double")), 4)


def delivery_kpis_from_parts(spark: SparkSession, work: str) -> DataFrame:
    """Monthly delivery KPIs of the orders streamed so far."""
    return delivery_kpis_from(delivery_parts(counted_orders(spark, work)))


def delivery_kpis_from(parts: DataFrame) -> DataFrame:
    t = parts.groupBy("order_year", "order_month").agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("delivered").cast("bigint").alias("delivered"),
        F.sum("delayed").cast("bigint").alias("delayed"),
        F.sum("cancelled").cast("bigint").alias("cancelled"),
        F.sum("delay_sum").alias("_ds"),
        F.sum("delay_n").alias("_dn"),
        F.coalesce(F.sum("value_sum"), F.lit(0)).cast("decimal(31,2)").alias("total_order_value"),
    )
    return t.select(
        "order_year",
        "order_month",
        "total_orders",
        "delivered",
        "delayed",
        "cancelled",
        F.try_divide(F.col("_ds").cast("double"), F.when(F.col("_dn") > 0, F.col("_dn")).cast("double")).alias(
            "avg_delay_days"
        ),
        "total_order_value",
        _ratio4(F.col("delivered"), F.col("total_orders")).alias("delivery_rate"),
        _ratio4(F.col("cancelled"), F.col("total_orders")).alias("cancellation_rate"),
    )


def supplier_kpis_from_parts(spark: SparkSession, work: str, suppliers: DataFrame) -> DataFrame:
    """Monthly supplier KPIs of the orders streamed so far, with the cleaned,
    flagged supplier's attributes."""
    parts = supplier_parts(counted_orders(spark, work))
    t = parts.groupBy("supplier_id", "order_year", "order_month").agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("value_sum"), F.lit(0)).cast("decimal(31,2)").alias("total_value"),
        F.sum("delay_sum").alias("_ds"),
        F.sum("delay_n").alias("_dn"),
        F.sum("on_time_orders").cast("bigint").alias("on_time_orders"),
        F.sum("critical_delays").cast("bigint").alias("critical_delays"),
        F.coalesce(F.sum("freight_sum"), F.lit(0)).cast("decimal(20,2)").alias("total_freight"),
    )
    kpis = t.select(
        "supplier_id",
        "order_year",
        "order_month",
        "total_orders",
        "total_value",
        F.try_divide(F.col("_ds").cast("double"), F.when(F.col("_dn") > 0, F.col("_dn")).cast("double")).alias(
            "avg_delay_days"
        ),
        "on_time_orders",
        "critical_delays",
        "total_freight",
        _ratio4(F.col("on_time_orders"), F.col("total_orders")).alias("otif_rate"),
    )
    attrs = suppliers.select("supplier_id", "supplier_name", "region", "tier", "risk_flag")
    return kpis.join(attrs, "supplier_id", "left")


def late_rows(spark: SparkSession, work: str) -> DataFrame:
    """The too-late feed rows written by the order stream."""
    return spark.read.schema(RAW_SCHEMAS["purchase_orders"]).parquet(f"{work}/late_rows")


# Critical alerts ------------------------------------------------------------


def alerting_rows(raw_batch: DataFrame) -> DataFrame:
    """Feed rows that, cleaned and enriched on their own, are critically late
    and still open."""
    rows = typed_order_rows(raw_batch)
    enriched = enrich_orders(rows)
    return enriched.where(
        F.col("is_delayed_critical") & F.col("status").isNotNull() & ~F.col("status").isin(*OPEN_EXCLUDED)
    ).select("order_id", F.col("ingest_seq").alias("alert_seq"), "supplier_id", "delay_days", "status")


def alert_batch(spark: SparkSession, work: str):
    """Writes the alerts of a batch that no earlier batch has raised already."""

    def handle(updated: DataFrame, batch_id: int) -> None:
        alerts = updated.select("order_id", "_first.*").select(*ALERT_COLUMNS)
        if batch_id > 0:
            raised = spark.read.schema(ALERT_SCHEMA).parquet(f"{work}/alerts").where(F.col("batch") < batch_id)
            alerts = alerts.join(raised, ["order_id", "alert_seq"], "left_anti")
        alerts.write.mode("overwrite").parquet(_batch_path(work, "alerts", batch_id))

    return handle


def run_alert_stream(spark: SparkSession, data_dir: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for orders whose version arrives critically late and still
    open, the first time any version does; the state store remembers the first
    alerting version per order."""
    stream = feed_stream(spark, data_dir, "purchase_orders", max_files_per_trigger)
    firsts = first_versions(alerting_rows(stream), "order_id", "alert_seq")
    run_until_caught_up(firsts, alert_batch(spark, work), f"{work}/_checkpoint", "update")
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(f"{work}/alerts")
    # An earlier version that arrived later has replaced the order's first alert.
    first = alerts.groupBy("order_id").agg(F.min_by(F.struct(*ALERT_COLUMNS), "alert_seq").alias("first"))
    return first.select("first.*")


# Upserts ----------------------------------------------------------------------


def run_orders_upsert_stream(
    spark: SparkSession, data_dir: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep ``<work>/orders`` holding each order's latest version."""
    target = f"{work}/orders"

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert.upsert_orders(spark, target, batch)

    stream = feed_stream(spark, data_dir, "purchase_orders", max_files_per_trigger)
    run_until_caught_up(stream, handle, f"{work}/_checkpoint")
    return upsert.read_orders(spark, target)


def position_order() -> list[Column]:
    """Newest stock row first: latest update time (null oldest), then the
    larger record id."""
    return [F.col("last_updated").desc_nulls_last(), F.col("record_id").desc()]


def run_stock_position_stream(
    spark: SparkSession, data_dir: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep ``<work>/positions`` holding the latest stock row per product and
    warehouse; an older row arriving late never replaces a newer one."""
    target = f"{work}/positions"
    keys = ["product_id", "warehouse_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = clean_inventory(batch).where(F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull())
        upsert.merge_into(spark, target, rows.select(*STOCK_POSITION_COLUMNS), keys, position_order())

    stream = feed_stream(spark, data_dir, "inventory", max_files_per_trigger)
    run_until_caught_up(stream, handle, f"{work}/_checkpoint")
    return upsert.read_target(spark, target, keys, position_order()).select(*STOCK_POSITION_COLUMNS)

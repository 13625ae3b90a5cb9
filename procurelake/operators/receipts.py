"""Goods receipts against purchase orders: what arrived of each order, and which
suppliers deliver on time and in full.

Receipts are added up per order before they meet the orders, so split deliveries never
multiply order rows. A receipt delivered twice by the feed counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions import normalise_id
from procurelake.functions.sql_text import sql_norm

OTIF_TARGET = 0.90


def clean_receipts(raw: DataFrame) -> DataFrame:
    """One row per receipt, with the order's id normalised."""
    return raw.withColumn("order_id", normalise_id("order_id")).dropDuplicates(["receipt_id"])


def incomplete_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts without an order or a quantity, for the goods-in desk to complete."""
    return receipts.where("order_id is null or delivered_quantity is null")


def received_per_order(receipts: DataFrame) -> DataFrame:
    """Per order with receipts: their number, units received and sent back, and the last
    delivery day."""
    units = F.col("delivered_quantity").cast("bigint")
    return (
        receipts.where("order_id is not null")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_receipts"),
            F.coalesce(F.sum(F.when(units > 0, units)), F.lit(0)).alias("received_units"),
            F.coalesce(-F.sum(F.when(units < 0, units)), F.lit(0)).alias("returned_units"),
            F.max("delivered_on").alias("last_delivered_on"),
        )
    )


def match_receipts(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every order, and every order id that only receipts name, with what arrived and
    whether that is what was ordered. Invoices are held back unless it matches."""
    ordered = orders.select("order_id", "supplier_id", F.col("quantity").alias("ordered_units"), F.lit(True).alias("known"))
    none = F.lit(0).cast("bigint")
    net = F.col("received_units") - F.col("returned_units")
    state = (
        F.when(F.col("known").isNull(), "unknown_order")
        .when(F.col("n_receipts") == 0, "not_received")
        .when(F.col("ordered_units").isNull(), "unchecked")
        .when(net < F.col("ordered_units"), "short")
        .when(net == F.col("ordered_units"), "matched")
        .otherwise("surplus")
    )
    counts = {c: F.coalesce(c, none) for c in ("n_receipts", "received_units", "returned_units")}
    return (
        ordered.join(received_per_order(receipts), "order_id", "full")
        .withColumns(counts)
        .select("order_id", "supplier_id", "ordered_units", *counts, "last_delivered_on", state.alias("match_state"))
    )


def otif_in_full(orders: DataFrame, receipts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier and month, how many orders came on time, in full, and both. Orders not
    delivered at all are not in full."""
    per_order = received_per_order(receipts).select("order_id", (F.col("received_units") - F.col("returned_units")).alias("received"))
    in_full = F.coalesce(F.coalesce("received", F.lit(0)) >= F.col("quantity"), F.lit(False))
    monthly = (
        orders.where("supplier_id is not null and order_year is not null")
        .select("order_id", "supplier_id", "order_year", "order_month", "quantity", "is_on_time")
        .join(per_order, "order_id", "left")
        .groupBy("supplier_id", "order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if("is_on_time").alias("on_time_orders"),
            F.count_if(in_full).alias("in_full_orders"),
            F.count_if(in_full & F.col("is_on_time")).alias("otif_orders"),
        )
    )
    rate = F.col("otif_orders") / F.col("total_orders")
    return monthly.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left").select(
        "supplier_id", "order_year", "order_month", "supplier_name", "total_orders", "on_time_orders", "in_full_orders", "otif_orders",
        rate.alias("true_otif_rate"), (rate >= OTIF_TARGET).alias("meets_target"),
    )


_RECEIVED = f""", received AS (
  SELECT order_id, count(*) AS n_receipts,
         coalesce(sum(delivered_quantity) FILTER (delivered_quantity > 0), 0) AS received_units,
         coalesce(-sum(delivered_quantity) FILTER (delivered_quantity < 0), 0) AS returned_units,
         max(delivered_on) AS last_delivered_on
  FROM (SELECT DISTINCT receipt_id, {sql_norm('order_id')} AS order_id, delivered_quantity, delivered_on FROM goods_receipts)
  WHERE order_id IS NOT NULL GROUP BY order_id
)
"""
MATCH_RECEIPTS_SQL_TAIL = _RECEIVED + """SELECT coalesce(o.order_id, r.order_id) AS order_id, supplier_id, quantity AS ordered_units,
       CAST(coalesce(n_receipts, 0) AS BIGINT) AS n_receipts, CAST(coalesce(received_units, 0) AS BIGINT) AS received_units,
       CAST(coalesce(returned_units, 0) AS BIGINT) AS returned_units, last_delivered_on,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN r.order_id IS NULL THEN 'not_received'
            WHEN quantity IS NULL THEN 'unchecked' WHEN received_units - returned_units < quantity THEN 'short'
            WHEN received_units - returned_units = quantity THEN 'matched' ELSE 'surplus' END AS match_state
FROM clean_orders o FULL JOIN received r ON o.order_id = r.order_id"""

OTIF_IN_FULL_SQL_TAIL = _RECEIVED + """SELECT *, otif_orders / total_orders AS true_otif_rate, otif_orders / total_orders >= 0.9 AS meets_target
FROM (
  SELECT supplier_id, order_year, order_month, any_value(supplier_name) AS supplier_name, count(*) AS total_orders,
         count_if(is_on_time) AS on_time_orders, count_if(in_full) AS in_full_orders, count_if(in_full AND is_on_time) AS otif_orders
  FROM (
    SELECT o.*, s.supplier_name, coalesce(coalesce(received_units - returned_units, 0) >= quantity, false) AS in_full
    FROM enrich_orders o LEFT JOIN received r ON o.order_id = r.order_id
    LEFT JOIN clean_suppliers s ON o.supplier_id = s.supplier_id
    WHERE o.supplier_id IS NOT NULL AND order_year IS NOT NULL
  ) GROUP BY ALL
)"""

"""Derived columns: order value, delay and flags; stock availability and value;
supplier risk class."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.operators.cleaning import INVENTORY_COLUMNS


@dataclass(frozen=True)
class Thresholds:
    """Business thresholds of the risk, stock and delay rules."""

    defect_rate_high: float = 0.05
    on_time_rate_low: float = 0.70
    low_stock_factor: float = 1.2
    critical_delay_days: int = 3


DEFAULTS = Thresholds()


def risk_flag(defect_rate, on_time_rate, t: Thresholds = DEFAULTS):
    """Critical when the defect rate is above its bound and the on-time rate
    below its bound, High for the defect condition alone, Medium for the
    on-time condition alone, else Low. A null rate never meets its condition;
    both bounds are strict (exactly 0.05 or 0.70 gives Low)."""
    defect = F.coalesce(F.col(defect_rate) > t.defect_rate_high, F.lit(False))
    late = F.coalesce(F.col(on_time_rate) < t.on_time_rate_low, F.lit(False))
    return (
        F.when(defect & late, "Critical")
        .when(defect, "High")
        .when(late, "Medium")
        .otherwise("Low")
    )


def critical_delay(t: Thresholds = DEFAULTS) -> Column:
    """Whether an order is late by more days than its threshold."""
    return F.coalesce(F.col("delay_days") > t.critical_delay_days, F.lit(False))


def low_stock(t: Thresholds = DEFAULTS) -> Column:
    """Whether a stock row holds less than its share of the safety stock."""
    least = F.lit(t.low_stock_factor).cast("decimal(2,1)") * F.col("safety_stock")
    return F.coalesce(F.col("available_qty") < least, F.lit(False))


def flag_suppliers(suppliers: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Cleaned suppliers with ``risk_flag`` appended."""
    return suppliers.withColumn("risk_flag", risk_flag("defect_rate", "on_time_rate", t))


def enrich_orders(orders: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Cleaned orders plus value, total cost, delay, on-time and critical flags
    and calendar fields. A projection: no shuffle."""
    elapsed = F.timestamp_diff("DAY", F.col("expected_date"), F.col("actual_date"))
    delay = F.when(elapsed < 0, F.lit(0)).otherwise(elapsed).cast("int")
    value = F.col("quantity") * F.col("unit_price")
    return orders.withColumns(
        {
            "order_value": value,
            "total_cost": value + F.col("freight_cost"),
            "delay_days": delay,
        }
    ).withColumns(
        {
            "is_on_time": F.coalesce(F.col("delay_days") == 0, F.lit(True)),
            "is_delayed_critical": critical_delay(t),
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_quarter": F.quarter("order_date"),
        }
    )


def enrich_inventory(inventory: DataFrame, products: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Stock rows with product levels and cost attached (null-safe key match,
    the null product id matching the product master's null-id row) and
    availability, value and stock flags derived.

    ``products`` holds one row per id, so the left join never multiplies stock
    rows. No join hint is forced: Spark broadcasts the product side only while
    its measured size stays under the broadcast threshold and otherwise runs a
    sort-merge join (split for skew by adaptive execution).
    """
    dim = products.select(
        F.col("product_id").alias("_pid"), "safety_stock", "reorder_point", "unit_cost"
    )
    joined = inventory.join(dim, inventory["product_id"].eqNullSafe(dim["_pid"]), "left").drop("_pid")
    diff = F.col("quantity_on_hand") - F.col("quantity_reserved")
    available = F.when(diff < 0, F.lit(0)).otherwise(diff).cast("int")
    return joined.select(*INVENTORY_COLUMNS, "safety_stock", "reorder_point", "unit_cost").withColumn(
        "available_qty", available
    ).withColumns(
        {
            "stock_value": F.col("available_qty") * F.coalesce(F.col("unit_cost"), F.lit(0).cast("decimal(10,2)")),
            "is_low_stock": low_stock(t),
            "is_stockout": F.coalesce(F.col("available_qty") == 0, F.lit(False)),
        }
    )


FLAGGED_SUPPLIERS_CTE = """flagged_suppliers AS (
  SELECT *, CASE WHEN defect_rate > 0.05 AND on_time_rate < 0.70 THEN 'Critical'
                 WHEN defect_rate > 0.05 THEN 'High'
                 WHEN on_time_rate < 0.70 THEN 'Medium'
                 ELSE 'Low' END AS risk_flag
  FROM clean_suppliers
)"""

ENRICH_ORDERS_CTE = """enrich_orders AS (
  SELECT *, coalesce(delay_days = 0, true) AS is_on_time,
         coalesce(delay_days > 3, false) AS is_delayed_critical,
         CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(month(order_date) AS INTEGER) AS order_month,
         CAST(quarter(order_date) AS INTEGER) AS order_quarter
  FROM (
    SELECT *, CAST(quantity * unit_price AS DECIMAL(21,2)) AS order_value,
           CAST(quantity * unit_price + freight_cost AS DECIMAL(22,2)) AS total_cost,
           CAST(CASE WHEN date_sub('day', expected_date, actual_date) < 0 THEN 0
                     ELSE date_sub('day', expected_date, actual_date) END AS INTEGER) AS delay_days
    FROM clean_orders
  )
)"""

ENRICH_INVENTORY_CTE = """enrich_inventory AS (
  SELECT *, CAST(available_qty * coalesce(unit_cost, 0) AS DECIMAL(21,2)) AS stock_value,
         coalesce(available_qty < 1.2 * safety_stock, false) AS is_low_stock,
         coalesce(available_qty = 0, false) AS is_stockout
  FROM (
    SELECT i.*, p.safety_stock, p.reorder_point, p.unit_cost,
           CAST(CASE WHEN i.quantity_on_hand - i.quantity_reserved < 0 THEN 0
                     ELSE i.quantity_on_hand - i.quantity_reserved END AS INTEGER) AS available_qty
    FROM clean_inventory i LEFT JOIN clean_products p ON i.product_id IS NOT DISTINCT FROM p.product_id
  )
)"""

"""The three KPI tables of the nightly job.

All three group with partial (map-side) aggregation before the shuffle, so a hot
key such as a supplier that takes a tenth of all orders costs one partial row
per map task, not a tenth of the data in one reducer. Rows with a null grouping
key are dropped, an all-null sum counts as 0 and ratios are rounded to four
places with ties to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions import round_half_even


def _sum0(c: str, dtype: str):
    return F.coalesce(F.sum(c), F.lit(0).cast(dtype))


def ratio4(num: str, den: str):
    return round_half_even(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")), 4)


def supplier_kpis(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Monthly performance per supplier, with the flagged supplier's attributes.

    ``orders`` is enriched orders; ``suppliers`` is cleaned, flagged suppliers.
    The aggregate is computed before the join, so the join sees one row per
    supplier and month.
    """
    monthly = (
        orders.where(
            F.col("supplier_id").isNotNull() & F.col("order_year").isNotNull() & F.col("order_month").isNotNull()
        )
        .groupBy("supplier_id", "order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _sum0("order_value", "decimal(31,2)").alias("total_value"),
            F.avg("delay_days").alias("avg_delay_days"),
            F.count_if("is_on_time").alias("on_time_orders"),
            F.count_if("is_delayed_critical").alias("critical_delays"),
            _sum0("freight_cost", "decimal(20,2)").alias("total_freight"),
        )
        .withColumn("otif_rate", ratio4("on_time_orders", "total_orders"))
    )
    attrs = suppliers.select("supplier_id", "supplier_name", "region", "tier", "risk_flag")
    return monthly.join(attrs, "supplier_id", "left")


def inventory_kpis(inventory: DataFrame) -> DataFrame:
    """Per warehouse: distinct products, stock value, low and stocked-out rows,
    mean on-hand quantity and stocked-out rows per distinct product."""
    return (
        inventory.where(F.col("warehouse_id").isNotNull())
        .groupBy("warehouse_id")
        .agg(
            F.count_distinct("product_id").alias("total_skus"),
            _sum0("stock_value", "decimal(31,2)").alias("total_stock_value"),
            F.count_if("is_low_stock").alias("low_stock_items"),
            F.count_if("is_stockout").alias("stockout_items"),
            F.avg("quantity_on_hand").alias("avg_qty_on_hand"),
        )
        .withColumn("stockout_pct", ratio4("stockout_items", "total_skus"))
    )


def delivery_kpis(orders: DataFrame) -> DataFrame:
    """Monthly delivery trend over enriched orders; status matches are exact."""
    status = F.col("status")
    return (
        orders.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull())
        .groupBy("order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(status == "Delivered").alias("delivered"),
            F.count_if(status == "Delayed").alias("delayed"),
            F.count_if(status == "Cancelled").alias("cancelled"),
            F.avg("delay_days").alias("avg_delay_days"),
            _sum0("order_value", "decimal(31,2)").alias("total_order_value"),
        )
        .withColumns(
            {
                "delivery_rate": ratio4("delivered", "total_orders"),
                "cancellation_rate": ratio4("cancelled", "total_orders"),
            }
        )
    )


SUPPLIER_KPIS_CTE = """supplier_kpis AS (
  SELECT m.*, s.supplier_name, s.region, s.tier, s.risk_flag
  FROM (
    SELECT supplier_id, order_year, order_month,
           CAST(count(*) AS BIGINT) AS total_orders,
           CAST(coalesce(sum(order_value), 0) AS DECIMAL(31,2)) AS total_value,
           avg(delay_days) AS avg_delay_days,
           CAST(count_if(is_on_time) AS BIGINT) AS on_time_orders,
           CAST(count_if(is_delayed_critical) AS BIGINT) AS critical_delays,
           CAST(coalesce(sum(freight_cost), 0) AS DECIMAL(20,2)) AS total_freight,
           round_even(count_if(is_on_time) / count(*) * 10000, 0) / 10000 AS otif_rate
    FROM enrich_orders
    WHERE supplier_id IS NOT NULL AND order_year IS NOT NULL AND order_month IS NOT NULL
    GROUP BY ALL
  ) m LEFT JOIN flagged_suppliers s ON m.supplier_id = s.supplier_id
)"""

INVENTORY_KPIS_CTE = """inventory_kpis AS (
  SELECT warehouse_id,
         CAST(count(DISTINCT product_id) AS BIGINT) AS total_skus,
         CAST(coalesce(sum(stock_value), 0) AS DECIMAL(31,2)) AS total_stock_value,
         CAST(count_if(is_low_stock) AS BIGINT) AS low_stock_items,
         CAST(count_if(is_stockout) AS BIGINT) AS stockout_items,
         avg(quantity_on_hand) AS avg_qty_on_hand,
         round_even(count_if(is_stockout) / nullif(count(DISTINCT product_id), 0) * 10000, 0) / 10000
           AS stockout_pct
  FROM enrich_inventory
  WHERE warehouse_id IS NOT NULL
  GROUP BY warehouse_id
)"""

DELIVERY_KPIS_CTE = """delivery_kpis AS (
  SELECT order_year, order_month,
         CAST(count(*) AS BIGINT) AS total_orders,
         CAST(count_if(coalesce(status = 'Delivered', false)) AS BIGINT) AS delivered,
         CAST(count_if(coalesce(status = 'Delayed', false)) AS BIGINT) AS delayed,
         CAST(count_if(coalesce(status = 'Cancelled', false)) AS BIGINT) AS cancelled,
         avg(delay_days) AS avg_delay_days,
         CAST(coalesce(sum(order_value), 0) AS DECIMAL(31,2)) AS total_order_value,
         round_even(count_if(coalesce(status = 'Delivered', false)) / count(*) * 10000, 0) / 10000 AS delivery_rate,
         round_even(count_if(coalesce(status = 'Cancelled', false)) / count(*) * 10000, 0) / 10000 AS cancellation_rate
  FROM enrich_orders
  WHERE order_year IS NOT NULL AND order_month IS NOT NULL
  GROUP BY order_year, order_month
)"""

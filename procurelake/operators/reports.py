"""The seven operational reports over curated tables.

Reports follow SQL rules: null groups are kept, null keys never join, a sum of
only nulls is null and ``ROUND`` takes halves away from zero. Aggregations run
before joins wherever the grouping key determines the joined attributes, so
joins see one row per key rather than one per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions import round_half_up

OPEN_EXCLUDED = ("Cancelled", "Delivered")


def money_double(c) -> F.Column:
    """A decimal amount rounded to cents, as a double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 2).cast("double")


def mean_money(c: str) -> F.Column:
    """Mean of a decimal amount as a double: exact decimal sum over the count."""
    return F.sum(c).cast("double") / F.count(c)


def top_suppliers_by_value(orders: DataFrame, suppliers: DataFrame, year: int = 2023, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the highest order value in ``year``."""
    per_supplier = (
        orders.where(F.col("order_year") == year)
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("order_value").alias("_value"),
            F.avg("delay_days").alias("_delay"),
            F.count_if("is_on_time").alias("_on_time"),
        )
    )
    attrs = suppliers.select("supplier_id", "supplier_name", "region", "tier", "risk_flag")
    ranked = per_supplier.join(attrs, "supplier_id").select(
        "supplier_id",
        "supplier_name",
        "region",
        "tier",
        "risk_flag",
        "total_orders",
        money_double("_value").alias("total_order_value"),
        round_half_up("_delay", 2).alias("avg_delay_days"),
        round_half_up(F.col("_on_time") / F.col("total_orders"), 4).alias("otif_rate"),
    )
    return (
        ranked.orderBy(F.col("total_order_value").desc_nulls_last(), F.col("supplier_id").asc())
        .limit(k)
        .drop("supplier_id")
    )


def delivery_trend(delivery_kpis: DataFrame) -> DataFrame:
    """Monthly delivery KPIs with rates as percentages, in date order."""
    return delivery_kpis.select(
        "order_year",
        "order_month",
        "total_orders",
        "delivered",
        "delayed",
        "cancelled",
        round_half_up(F.col("delivery_rate") * 100, 2).alias("delivery_rate_pct"),
        round_half_up(F.col("cancellation_rate") * 100, 2).alias("cancellation_rate_pct"),
        round_half_up("avg_delay_days", 2).alias("avg_delay_days"),
        money_double("total_order_value").alias("total_order_value"),
    ).orderBy("order_year", "order_month")


def warehouse_health(inventory_kpis: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock health per warehouse with city and utilisation, worst stockout
    share first."""
    sites = warehouses.select("warehouse_id", "city", "utilization_pct")
    return (
        inventory_kpis.join(sites, "warehouse_id", "left")
        .select(
            "warehouse_id",
            "city",
            "total_skus",
            money_double("total_stock_value").alias("total_stock_value"),
            "low_stock_items",
            "stockout_items",
            round_half_up(F.col("stockout_pct") * 100, 2).alias("stockout_pct"),
            round_half_up(F.col("utilization_pct") * 100, 2).alias("utilization_pct"),
        )
        .orderBy(F.col("stockout_pct").desc_nulls_last(), F.col("warehouse_id").asc())
    )


def supplier_risk_summary(suppliers: DataFrame) -> DataFrame:
    """Active suppliers per risk level, Critical first."""
    rank = (
        F.when(F.col("risk_flag") == "Critical", 1)
        .when(F.col("risk_flag") == "High", 2)
        .when(F.col("risk_flag") == "Medium", 3)
        .otherwise(4)
    )
    return (
        suppliers.where(F.col("is_active"))
        .groupBy("risk_flag")
        .agg(
            F.count(F.lit(1)).alias("supplier_count"),
            round_half_up(F.avg("on_time_rate") * 100, 2).alias("avg_on_time_pct"),
            round_half_up(F.avg("defect_rate") * 100, 4).alias("avg_defect_rate_pct"),
            round_half_up(F.avg("lead_time_days"), 1).alias("avg_lead_time_days"),
        )
        .orderBy(rank, F.col("risk_flag"))
    )


#: Products of two counts outgrow 64 bits on large feeds.
WIDE = "decimal(19,0)"


def inventory_turnover(products: DataFrame, orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units ordered against mean stock on hand per category, weighted as the
    report's product-level join fans out, but computed from per-product
    aggregates instead of joining orders to stock rows.

    Joining each order to every stock row of its product grows with the product
    of the two fact tables; here each fact is reduced to one row per product
    first (map-side partial aggregation), and the fan-out is reproduced by
    weighting: units = sum(q * n_i), mean = sum(h * n_o) / sum(c * n_o).
    """
    o = (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_o"), F.sum("quantity").alias("q"))
    )
    i = (
        inventory.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_i"),
            F.sum("quantity_on_hand").alias("h"),
            F.count("quantity_on_hand").alias("c"),
        )
    )
    known = products.where(F.col("product_id").isNotNull()).select("product_id", "category")
    weighted = (
        known.join(o, "product_id", "left")
        .join(i, "product_id", "left")
        .select(
            "category",
            "product_id",
            (F.col("q").cast(WIDE) * F.greatest(F.coalesce("n_i", F.lit(0)), F.lit(1))).alias("wq"),
            (F.col("h").cast(WIDE) * F.greatest(F.coalesce("n_o", F.lit(0)), F.lit(1))).alias("wh"),
            (F.coalesce("c", F.lit(0)).cast(WIDE) * F.greatest(F.coalesce("n_o", F.lit(0)), F.lit(1))).alias("wc"),
        )
    )
    null_id_categories = products.where(F.col("product_id").isNull()).select(
        "category",
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("decimal(38,0)").alias("wq"),
        F.lit(None).cast("decimal(38,0)").alias("wh"),
        F.lit(0).cast("decimal(38,0)").alias("wc"),
    )
    per_cat = (
        weighted.unionByName(null_id_categories)
        .groupBy("category")
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            F.sum("wq").alias("units"),
            F.try_divide(F.sum("wh").cast("double"), F.sum("wc").cast("double")).alias("mean"),
        )
    )
    ratio = F.try_divide(F.col("units").cast("double"), F.when(F.col("mean") != 0, F.col("mean")))
    return per_cat.select(
        "category",
        "product_count",
        round_half_up(F.col("units").cast("double"), 0).alias("total_units_ordered"),
        round_half_up("mean", 0).alias("avg_qty_on_hand"),
        round_half_up(ratio, 2).alias("inventory_turnover"),
    ).orderBy(F.col("inventory_turnover").desc_nulls_last(), F.col("category").asc_nulls_first())


def critical_delayed_orders(orders: DataFrame, suppliers: DataFrame, products: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` open orders with the longest critical delays, with names."""
    open_critical = orders.where(
        F.col("is_delayed_critical") & F.col("status").isNotNull() & ~F.col("status").isin(*OPEN_EXCLUDED)
    )
    sup = suppliers.select("supplier_id", "supplier_name")
    prod = products.select("product_id", "product_name", "category")
    return (
        open_critical.join(sup, "supplier_id")
        .join(prod, "product_id")
        .select(
            "order_id",
            "supplier_id",
            "supplier_name",
            "product_id",
            "product_name",
            "category",
            "order_date",
            "expected_date",
            "actual_date",
            "delay_days",
            "status",
            money_double("order_value").alias("order_value"),
        )
        .orderBy(F.col("delay_days").desc_nulls_last(), F.col("order_id").asc())
        .limit(k)
    )


def carrier_spend(orders: DataFrame) -> DataFrame:
    """Quarterly shipments, freight spend, mean freight and mean delay per
    carrier; null years, quarters and carriers are groups of their own."""
    return (
        orders.groupBy("order_year", "order_quarter", "carrier")
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            money_double(F.sum("freight_cost")).alias("total_freight_cost"),
            round_half_up(mean_money("freight_cost"), 2).alias("avg_freight_cost"),
            round_half_up(F.avg("delay_days"), 2).alias("avg_delay_days"),
        )
        .orderBy(
            F.col("order_year").asc_nulls_first(),
            F.col("order_quarter").asc_nulls_first(),
            F.col("total_freight_cost").desc_nulls_last(),
            F.col("carrier").asc_nulls_first(),
        )
    )


TOP_SUPPLIERS_BY_VALUE_SQL_TAIL = """SELECT supplier_name, region, tier, risk_flag, total_orders,
       total_order_value, avg_delay_days, otif_rate
FROM (
  SELECT o.supplier_id, s.supplier_name, s.region, s.tier, s.risk_flag,
         CAST(count(*) AS BIGINT) AS total_orders,
         CAST(round(sum(o.order_value), 2) AS DOUBLE) AS total_order_value,
         round(avg(o.delay_days) * 100, 0) / 100 AS avg_delay_days,
         round(count_if(o.is_on_time) / count(*) * 10000, 0) / 10000 AS otif_rate
  FROM enrich_orders o JOIN flagged_suppliers s ON o.supplier_id = s.supplier_id
  WHERE o.order_year = 2023
  GROUP BY o.supplier_id, s.supplier_name, s.region, s.tier, s.risk_flag
)
ORDER BY total_order_value DESC NULLS LAST, supplier_id
LIMIT 10"""

DELIVERY_TREND_SQL_TAIL = """SELECT order_year, order_month, total_orders, delivered, delayed, cancelled,
       round(delivery_rate * 100 * 100, 0) / 100 AS delivery_rate_pct,
       round(cancellation_rate * 100 * 100, 0) / 100 AS cancellation_rate_pct,
       round(avg_delay_days * 100, 0) / 100 AS avg_delay_days,
       CAST(round(total_order_value, 2) AS DOUBLE) AS total_order_value
FROM delivery_kpis ORDER BY order_year, order_month"""

WAREHOUSE_HEALTH_SQL_TAIL = """SELECT k.warehouse_id, w.city, k.total_skus,
       CAST(round(k.total_stock_value, 2) AS DOUBLE) AS total_stock_value,
       k.low_stock_items, k.stockout_items,
       round(k.stockout_pct * 100 * 100, 0) / 100 AS stockout_pct,
       round(w.utilization_pct * 100 * 100, 0) / 100 AS utilization_pct
FROM inventory_kpis k LEFT JOIN warehouses w ON k.warehouse_id = w.warehouse_id
ORDER BY stockout_pct DESC NULLS LAST, k.warehouse_id"""

SUPPLIER_RISK_SUMMARY_SQL_TAIL = """SELECT risk_flag, CAST(count(*) AS BIGINT) AS supplier_count,
       round(avg(on_time_rate) * 100 * 100, 0) / 100 AS avg_on_time_pct,
       round(avg(defect_rate) * 100 * 10000, 0) / 10000 AS avg_defect_rate_pct,
       round(avg(lead_time_days) * 10, 0) / 10 AS avg_lead_time_days
FROM flagged_suppliers WHERE is_active
GROUP BY risk_flag
ORDER BY CASE risk_flag WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 ELSE 4 END"""

# The full fan-out join, as the report defines it; the Spark operator reaches
# the same numbers from per-product aggregates.
INVENTORY_TURNOVER_SQL_TAIL = """SELECT category, product_count,
       round(units, 0) AS total_units_ordered,
       round(mean, 0) AS avg_qty_on_hand,
       round(CAST(units AS DOUBLE) / nullif(mean, 0) * 100, 0) / 100 AS inventory_turnover
FROM (
  SELECT p.category,
         CAST(count(DISTINCT p.product_id) AS BIGINT) AS product_count,
         sum(o.quantity) AS units,
         avg(i.quantity_on_hand) AS mean
  FROM clean_products p
  LEFT JOIN enrich_orders o ON p.product_id = o.product_id
  LEFT JOIN enrich_inventory i ON p.product_id = i.product_id
  GROUP BY p.category
)
ORDER BY inventory_turnover DESC NULLS LAST, category NULLS FIRST"""

CRITICAL_DELAYED_ORDERS_SQL_TAIL = """SELECT o.order_id, o.supplier_id, s.supplier_name, o.product_id,
       p.product_name, p.category, o.order_date, o.expected_date, o.actual_date, o.delay_days,
       o.status, CAST(round(o.order_value, 2) AS DOUBLE) AS order_value
FROM enrich_orders o
JOIN flagged_suppliers s ON o.supplier_id = s.supplier_id
JOIN clean_products p ON o.product_id = p.product_id
WHERE o.is_delayed_critical AND o.status NOT IN ('Cancelled', 'Delivered')
ORDER BY o.delay_days DESC NULLS LAST, o.order_id
LIMIT 50"""

CARRIER_SPEND_SQL_TAIL = """SELECT order_year, order_quarter, carrier,
       CAST(count(*) AS BIGINT) AS total_shipments,
       CAST(round(sum(freight_cost), 2) AS DOUBLE) AS total_freight_cost,
       round(CAST(sum(freight_cost) AS DOUBLE) / count(freight_cost) * 100, 0) / 100 AS avg_freight_cost,
       round(avg(delay_days) * 100, 0) / 100 AS avg_delay_days
FROM enrich_orders
GROUP BY order_year, order_quarter, carrier
ORDER BY order_year NULLS FIRST, order_quarter NULLS FIRST, total_freight_cost DESC NULLS LAST,
         carrier NULLS FIRST"""

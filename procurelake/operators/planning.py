"""Planning views for buyers and planners: quarterly supplier scorecards, stock
transfer candidates, freight cost per unit, the ageing of open orders and the
spread of purchase prices.

Each view reduces the fact table to one row per output key before any join,
and compares rows only through grouped aggregates (never by pairing rows of a
group), so a hot supplier or product costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN_CLOSED_STATUSES = ("Delivered", "Cancelled")
# Ageing buckets of open orders by whole days past the promised date:
# (label, lowest day count in the bucket), checked from the top down.
AGEING_BUCKETS = (("90+", 91), ("31-90", 31), ("8-30", 8), ("1-7", 1))
NOT_DUE = "not_due"


def supplier_scorecard_quarterly(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per known supplier and quarter: orders, on-time and critical shares,
    spend, and the supplier's share of its region's spend that quarter."""
    per_quarter = (
        orders.where(F.col("supplier_id").isNotNull() & F.col("order_year").isNotNull())
        .groupBy("supplier_id", "order_year", "order_quarter")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if("is_on_time").alias("_on_time"),
            F.count_if("is_delayed_critical").alias("_critical"),
            F.sum("order_value").alias("spend"),
        )
    )
    attrs = suppliers.select("supplier_id", "region", "tier", "risk_flag")
    card = per_quarter.join(attrs, "supplier_id")
    region_totals = card.groupBy("region", "order_year", "order_quarter").agg(F.sum("spend").alias("_region_spend"))
    rt = region_totals.select(
        F.col("region").alias("_r"), F.col("order_year").alias("_y"), F.col("order_quarter").alias("_q"),
        "_region_spend",
    )
    joined = card.join(
        rt,
        card["region"].eqNullSafe(rt["_r"]) & (card["order_year"] == rt["_y"]) & (card["order_quarter"] == rt["_q"]),
    )
    return joined.select(
        "supplier_id",
        "order_year",
        "order_quarter",
        "region",
        "tier",
        "risk_flag",
        "n_orders",
        (F.col("_on_time") / F.col("n_orders")).alias("on_time_rate"),
        (F.col("_critical") / F.col("n_orders")).alias("critical_share"),
        F.col("spend").cast("decimal(31,2)").alias("spend"),
        F.try_divide(
            F.col("spend").cast("double"), F.when(F.col("_region_spend") != 0, F.col("_region_spend")).cast("double")
        ).alias("region_spend_share"),
    )


def warehouse_rebalancing_candidates(inventory: DataFrame) -> DataFrame:
    """Stocked-out (product, warehouse) pairs for which another warehouse holds
    the product above its safety stock, with the number of such donors and the
    donor with the largest surplus (ties to the smaller warehouse id). Stock rows
    delivered twice count once."""
    sites = (
        inventory.dropDuplicates(["record_id"]).where(F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull())
        .groupBy("product_id", "warehouse_id")
        .agg(
            F.coalesce(F.sum("available_qty"), F.lit(0)).cast("bigint").alias("available"),
            F.max("safety_stock").alias("_safety"),
        )
    )
    surplus = F.col("available") - F.coalesce(F.col("_safety"), F.lit(0))
    donors = (
        sites.where(surplus > 0)
        .withColumn("_surplus", surplus.cast("bigint"))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_donors"),
            F.max("_surplus").alias("max_surplus"),
            F.min_by("warehouse_id", F.struct(-F.col("_surplus"), F.col("warehouse_id"))).alias("best_donor"),
        )
    )
    stocked_out = sites.where(F.col("available") == 0).select("product_id", "warehouse_id")
    return stocked_out.join(donors, "product_id")


def carrier_cost_per_unit(orders: DataFrame) -> DataFrame:
    """Freight cost per ordered unit per carrier and quarter, over orders with a
    carrier, a date, a freight cost and a positive quantity."""
    rows = orders.where(
        F.col("carrier").isNotNull()
        & F.col("order_year").isNotNull()
        & F.col("freight_cost").isNotNull()
        & (F.col("quantity") > 0)
    )
    return (
        rows.groupBy("carrier", "order_year", "order_quarter")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
            F.sum("freight_cost").cast("decimal(20,2)").alias("freight"),
        )
        .withColumn("freight_per_unit", F.col("freight").cast("double") / F.col("units"))
    )


def _bucket(days: Column) -> Column:
    out = F.when(days >= AGEING_BUCKETS[0][1], AGEING_BUCKETS[0][0])
    for label, low in AGEING_BUCKETS[1:]:
        out = out.when(days >= low, label)
    return out.otherwise(NOT_DUE)


def open_order_ageing(orders: DataFrame) -> DataFrame:
    """Open orders (no delivery date, a status other than Delivered or
    Cancelled, a promised date) per supplier and ageing bucket, where age is the
    whole days from the promised date to the latest order date in the data."""
    as_of = orders.agg(F.max("order_date")).scalar()
    open_orders = orders.where(
        F.col("actual_date").isNull()
        & F.col("expected_date").isNotNull()
        & F.col("status").isNotNull()
        & ~F.col("status").isin(*OPEN_CLOSED_STATUSES)
    )
    days = F.timestamp_diff("DAY", F.col("expected_date"), as_of)
    return (
        open_orders.withColumn("age_bucket", _bucket(days))
        .groupBy("supplier_id", "age_bucket")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("order_value").alias("open_value"))
    )


def supplier_price_variance(orders: DataFrame) -> DataFrame:
    """Per product and quarter: orders, distinct suppliers, lowest, highest and
    mean unit price, and the spread (highest - lowest) / mean, to spot price
    drift between suppliers and over time."""
    rows = orders.where(
        F.col("product_id").isNotNull() & F.col("order_year").isNotNull() & F.col("unit_price").isNotNull()
    )
    stats = rows.groupBy("product_id", "order_year", "order_quarter").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("supplier_id").alias("n_suppliers"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        (F.sum("unit_price").cast("double") / F.count(F.lit(1))).alias("avg_price"),
    )
    spread = (F.col("max_price") - F.col("min_price")).cast("double")
    return stats.withColumn(
        "price_spread", F.try_divide(spread, F.when(F.col("avg_price") != 0, F.col("avg_price")))
    )


SUPPLIER_PRICE_VARIANCE_SQL_TAIL = """SELECT product_id, order_year, order_quarter, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(DISTINCT supplier_id) AS BIGINT) AS n_suppliers,
       min(unit_price) AS min_price, max(unit_price) AS max_price,
       CAST(sum(unit_price) AS DOUBLE) / count(*) AS avg_price,
       CAST(max(unit_price) - min(unit_price) AS DOUBLE)
         / nullif(CAST(sum(unit_price) AS DOUBLE) / count(*), 0) AS price_spread
FROM enrich_orders
WHERE product_id IS NOT NULL AND order_year IS NOT NULL AND unit_price IS NOT NULL
GROUP BY product_id, order_year, order_quarter"""

SUPPLIER_SCORECARD_QUARTERLY_SQL_TAIL = """SELECT supplier_id, order_year, order_quarter, region, tier, risk_flag,
       n_orders, on_time / n_orders AS on_time_rate, critical / n_orders AS critical_share,
       CAST(spend AS DECIMAL(31,2)) AS spend,
       CAST(spend AS DOUBLE) / nullif(CAST(sum(spend) OVER (PARTITION BY region, order_year, order_quarter)
                                      AS DOUBLE), 0) AS region_spend_share
FROM (
  SELECT o.supplier_id, o.order_year, o.order_quarter, s.region, s.tier, s.risk_flag,
         CAST(count(*) AS BIGINT) AS n_orders, count_if(o.is_on_time) AS on_time,
         count_if(o.is_delayed_critical) AS critical, sum(o.order_value) AS spend
  FROM enrich_orders o JOIN flagged_suppliers s ON o.supplier_id = s.supplier_id
  WHERE o.order_year IS NOT NULL
  GROUP BY ALL
)"""

WAREHOUSE_REBALANCING_CANDIDATES_SQL_TAIL = """, sites AS (
  SELECT product_id, warehouse_id, CAST(coalesce(sum(available_qty), 0) AS BIGINT) AS available,
         max(safety_stock) AS safety
  FROM (SELECT DISTINCT record_id, product_id, warehouse_id, available_qty, safety_stock FROM enrich_inventory)
  WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
  GROUP BY product_id, warehouse_id
), donors AS (
  SELECT product_id, warehouse_id, CAST(available - coalesce(safety, 0) AS BIGINT) AS surplus
  FROM sites WHERE available - coalesce(safety, 0) > 0
)
SELECT s.product_id, s.warehouse_id, d.n_donors, d.max_surplus, d.best_donor
FROM sites s JOIN (
  SELECT product_id, CAST(count(*) AS BIGINT) AS n_donors, max(surplus) AS max_surplus,
         arg_min(warehouse_id, (-surplus, warehouse_id)) AS best_donor
  FROM donors GROUP BY product_id
) d ON s.product_id = d.product_id
WHERE s.available = 0"""

CARRIER_COST_PER_UNIT_SQL_TAIL = """SELECT carrier, order_year, order_quarter, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(freight_cost) AS DECIMAL(20,2)) AS freight,
       CAST(sum(freight_cost) AS DOUBLE) / sum(quantity) AS freight_per_unit
FROM enrich_orders
WHERE carrier IS NOT NULL AND order_year IS NOT NULL AND freight_cost IS NOT NULL AND quantity > 0
GROUP BY carrier, order_year, order_quarter"""

OPEN_ORDER_AGEING_SQL_TAIL = """SELECT supplier_id, age_bucket, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum(order_value) AS DECIMAL(31,2)) AS open_value
FROM (
  SELECT *, CASE WHEN d >= 91 THEN '90+' WHEN d >= 31 THEN '31-90' WHEN d >= 8 THEN '8-30'
                 WHEN d >= 1 THEN '1-7' ELSE 'not_due' END AS age_bucket
  FROM (SELECT *, date_sub('day', expected_date, (SELECT max(order_date) FROM enrich_orders)) AS d
        FROM enrich_orders)
  WHERE actual_date IS NULL AND expected_date IS NOT NULL AND status IS NOT NULL
    AND status NOT IN ('Delivered', 'Cancelled')
)
GROUP BY supplier_id, age_bucket"""

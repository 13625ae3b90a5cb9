"""Queries behind the dashboard: filter choices, headline cards, charts and the
table explorer. Each returns a small DataFrame computed on the cluster; global
totals are scalar subqueries, never values collected to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_YEAR = 2023
OTIF_TARGET_PCT = 90.0
# English three-letter month labels, January first.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Sort keys of the tables offered by the explorer.
PREVIEW_KEYS = {
    "orders": ("order_id",),
    "suppliers": ("supplier_id",),
    "delivery_kpis": ("order_year", "order_month"),
    "inventory_kpis": ("warehouse_id",),
    "supplier_kpis": ("supplier_id", "order_year", "order_month"),
}


def latest_year(delivery_kpis: DataFrame) -> Column:
    """The largest order year, as a scalar subquery."""
    return delivery_kpis.agg(F.max("order_year")).scalar()


def available_years(delivery_kpis: DataFrame) -> DataFrame:
    """Distinct years ascending, the latest marked default; (2023, true) when
    there is no data."""
    spark = delivery_kpis.sparkSession
    top = latest_year(delivery_kpis)
    years = delivery_kpis.select("order_year").where(F.col("order_year").isNotNull()).distinct()
    years = years.select("order_year", (F.col("order_year") == top).alias("is_default"))
    fallback = spark.range(1).select(
        F.lit(DEFAULT_YEAR).cast("int").alias("order_year"), F.lit(True).alias("is_default")
    ).where(top.isNull())
    return years.unionByName(fallback).orderBy("order_year")


def available_regions(suppliers: DataFrame) -> DataFrame:
    """Distinct non-null regions as stored, in code-point order."""
    return suppliers.select("region").where(F.col("region").isNotNull()).distinct().orderBy("region")


def _of_year(delivery_kpis: DataFrame, year: int | None) -> DataFrame:
    """The months of one year, by default the latest. The KPI table has one row per
    month, so a window over all of it is small and the orders are read only once."""
    if year is not None:
        return delivery_kpis.where(F.col("order_year") == year)
    latest = F.max("order_year").over(Window.partitionBy(F.lit(0)))
    return delivery_kpis.withColumn("_latest", latest).where(F.col("order_year") == F.col("_latest")).drop("_latest")


def yearly_summary(delivery_kpis: DataFrame, year: int | None = None) -> DataFrame:
    """Headline cards for one year (by default the latest)."""
    otif = F.avg("delivery_rate") * 100
    return _of_year(delivery_kpis, year).agg(
        (F.max("order_year") if year is None else F.lit(year).cast("int")).alias("order_year"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("total_order_value").cast("double"), F.lit(0.0)).alias("total_value"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).cast("bigint").alias("cancelled"),
        otif.alias("avg_otif_pct"),
        F.avg("avg_delay_days").alias("avg_delay_days"),
        (otif - OTIF_TARGET_PCT).alias("gap_to_target"),
    )


def monthly_volume(delivery_kpis: DataFrame, year: int | None = None) -> DataFrame:
    """Order count and delivery rate per month of one year, with month labels."""
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return _of_year(delivery_kpis, year).select(
        "order_month",
        F.element_at(labels, F.col("order_month")).alias("month_label"),
        "total_orders",
        (F.col("delivery_rate") * 100).alias("delivery_rate_pct"),
    ).orderBy("order_month")


def risk_distribution(suppliers: DataFrame, region: str | None = None) -> DataFrame:
    """Count and share of suppliers per risk level, inactive ones included."""
    rows = suppliers if region is None else suppliers.where(F.col("region") == F.lit(region))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (
        rows.groupBy("risk_flag")
        .agg(F.count(F.lit(1)).alias("supplier_count"))
        .withColumn("share", F.col("supplier_count") / total)
        .orderBy(F.col("supplier_count").desc(), F.col("risk_flag"))
    )


def warehouse_stockout_ranking(inventory_kpis: DataFrame) -> DataFrame:
    """Warehouses by stockout share, lowest first, nulls last."""
    return inventory_kpis.select("warehouse_id", "stockout_pct").orderBy(
        F.col("stockout_pct").asc_nulls_last(), F.col("warehouse_id")
    )


def top_suppliers_by_otif(supplier_kpis: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the best mean monthly on-time rate, returned in
    ascending order as the chart draws them."""
    means = (
        supplier_kpis.where(F.col("supplier_id").isNotNull() & F.col("supplier_name").isNotNull())
        .groupBy("supplier_id", "supplier_name")
        .agg(F.avg("otif_rate").alias("otif_rate"))
    )
    best = means.orderBy(F.col("otif_rate").desc_nulls_last(), F.col("supplier_id")).limit(k)
    return best.orderBy(F.col("otif_rate").asc_nulls_first(), F.col("supplier_id").desc())


def table_preview(tables: dict[str, DataFrame], name: str = "orders", n: int = 500) -> DataFrame:
    """The ``n`` rows with the smallest key of one curated table, in key order,
    each with the table's total row count."""
    if name not in PREVIEW_KEYS:
        raise KeyError(f"table {name!r} is not offered; choose one of {', '.join(PREVIEW_KEYS)}")
    df = tables[name]
    total = df.agg(F.count(F.lit(1))).scalar()
    return df.orderBy(*PREVIEW_KEYS[name]).limit(n).withColumn("total_rows", total)


AVAILABLE_YEARS_SQL_TAIL = """SELECT order_year, order_year = (SELECT max(order_year) FROM delivery_kpis) AS is_default
FROM (SELECT DISTINCT order_year FROM delivery_kpis WHERE order_year IS NOT NULL)
UNION ALL SELECT 2023, true WHERE NOT EXISTS (SELECT 1 FROM delivery_kpis)
ORDER BY order_year"""

AVAILABLE_REGIONS_SQL_TAIL = """SELECT DISTINCT region FROM clean_suppliers WHERE region IS NOT NULL
ORDER BY region"""

YEARLY_SUMMARY_SQL_TAIL = """SELECT CAST((SELECT max(order_year) FROM delivery_kpis) AS INTEGER) AS order_year,
       CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS total_orders,
       coalesce(CAST(sum(total_order_value) AS DOUBLE), 0.0) AS total_value,
       CAST(coalesce(sum(cancelled), 0) AS BIGINT) AS cancelled,
       avg(delivery_rate) * 100 AS avg_otif_pct,
       avg(avg_delay_days) AS avg_delay_days,
       avg(delivery_rate) * 100 - 90 AS gap_to_target
FROM delivery_kpis WHERE order_year = (SELECT max(order_year) FROM delivery_kpis)"""

MONTHLY_VOLUME_SQL_TAIL = """SELECT order_month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][order_month] AS month_label,
       total_orders, delivery_rate * 100 AS delivery_rate_pct
FROM delivery_kpis WHERE order_year = (SELECT max(order_year) FROM delivery_kpis)
ORDER BY order_month"""

RISK_DISTRIBUTION_SQL_TAIL = """SELECT risk_flag, CAST(count(*) AS BIGINT) AS supplier_count,
       count(*) / (SELECT count(*) FROM flagged_suppliers) AS share
FROM flagged_suppliers GROUP BY risk_flag
ORDER BY supplier_count DESC, risk_flag"""

WAREHOUSE_STOCKOUT_RANKING_SQL_TAIL = """SELECT warehouse_id, stockout_pct FROM inventory_kpis
ORDER BY stockout_pct NULLS LAST, warehouse_id"""

TOP_SUPPLIERS_BY_OTIF_SQL_TAIL = """SELECT * FROM (
  SELECT supplier_id, supplier_name, avg(otif_rate) AS otif_rate
  FROM supplier_kpis WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL
  GROUP BY supplier_id, supplier_name
  ORDER BY otif_rate DESC NULLS LAST, supplier_id LIMIT 10
) ORDER BY otif_rate NULLS FIRST, supplier_id DESC"""

TABLE_PREVIEW_SQL_TAIL = """SELECT *, (SELECT count(*) FROM enrich_orders) AS total_rows
FROM enrich_orders ORDER BY order_id LIMIT 500"""


def filter_cube(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Headline figures for every choice of year and region. ``all_years`` and
    ``all_regions`` mark totals, which keeps them apart from orders without a region.

    Orders are added up per supplier and year first; only these sums are expanded."""
    late = F.when(F.col("delay_days") > 0, F.col("delay_days"))
    per_supplier = (
        orders.where("order_year is not null")
        .groupBy("supplier_id", "order_year")
        .agg(
            F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("value"), F.count_if("is_on_time").alias("on_time"),
            F.count_if(F.col("status") == "Delivered").alias("delivered"), F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
            F.sum(late).alias("late_days"), F.count(late).alias("late"),
        )
        .join(suppliers.select("supplier_id", "region"), "supplier_id", "left")
    )
    share = lambda c: F.sum(c) / F.sum("n")
    return per_supplier.cube("order_year", "region").agg(
        (F.grouping("order_year") == 1).alias("all_years"), (F.grouping("region") == 1).alias("all_regions"),
        F.sum("n").alias("total_orders"), F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(31,2)").alias("total_order_value"),
        F.count_distinct("supplier_id").alias("n_suppliers"), share("on_time").alias("on_time_rate"),
        share("delivered").alias("delivery_rate"), share("cancelled").alias("cancellation_rate"),
        F.try_divide(F.sum("late_days"), F.sum("late")).alias("avg_late_delay"),
    ).select(
        "all_years", "order_year", "all_regions", "region", "total_orders", "total_order_value", "n_suppliers",
        "on_time_rate", "delivery_rate", "cancellation_rate", "avg_late_delay",
    )


FILTER_CUBE_SQL_TAIL = """SELECT grouping(order_year) = 1 AS all_years, order_year, grouping(region) = 1 AS all_regions, region, count(*) AS total_orders,
       CAST(coalesce(sum(order_value), 0) AS DECIMAL(31,2)) AS total_order_value, count(DISTINCT o.supplier_id) AS n_suppliers,
       count_if(is_on_time) / count(*) AS on_time_rate, count_if(coalesce(status = 'Delivered', false)) / count(*) AS delivery_rate,
       count_if(coalesce(status = 'Cancelled', false)) / count(*) AS cancellation_rate, avg(delay_days) FILTER (delay_days > 0) AS avg_late_delay
FROM enrich_orders o LEFT JOIN clean_suppliers s ON o.supplier_id = s.supplier_id
WHERE order_year IS NOT NULL GROUP BY CUBE (order_year, region) HAVING count(*) > 0"""

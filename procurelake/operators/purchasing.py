"""Decisions of buyers: which products matter most, what to reorder, whom to buy from, and
which orders were probably placed twice.

Orders are added up per product, or per product and supplier, before anything is joined
to them. Rankings over all products sort by range, so that no task sees them all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.session import checkpoint_root

#: Classes by the share of spend of all products ranked before, and by variation of demand.
SPEND_CLASSES = ((0.80, "A"), (0.95, "B"))
DEMAND_CLASSES = ((0.5, "X"), (1.0, "Y"))
AS_OF = dt.date(2024, 12, 31)


def _units(column: str = "quantity"):
    return F.coalesce(F.sum(F.col(column).cast("bigint")), F.lit(0))


def orders_of_known_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    return orders.join(products.select("product_id").where("product_id is not null"), "product_id", "left_semi")


def with_running_total(df: DataFrame, value: str, key: str) -> DataFrame:
    """``df`` with ``rank`` by falling ``value``, ties by ``key``, and ``before``, the sum of
    ``value`` over all rows ranked higher.

    Rows are sorted into ranges, each range is added up, and its rows start from the total
    of the ranges before it."""
    checkpoint_root(df.sparkSession)
    order = [F.desc(value), F.asc(key)]
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum")
    )
    inside = Window.partitionBy("_range").orderBy(*order)
    above = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        ranged.join(F.broadcast(starts), "_range")
        .withColumns({"rank": F.col("_n") + F.row_number().over(inside), "before": F.col("_sum") + above})
        .drop("_range", "_n", "_sum")
    )


def _class(column, limits, last: str, within):
    out = F.when(within(column, limits[0][0]), limits[0][1])
    for limit, name in limits[1:]:
        out = out.when(within(column, limit), name)
    return out.otherwise(last)


def product_abc_xyz(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Products by spend (A to C) and by how steady their monthly demand is (X to Z).
    Months without orders count as zero demand."""
    known = orders_of_known_products(orders.where("order_year is not null"), products)
    month = (F.col("order_year") * 12 + F.col("order_month")).alias("month")
    checkpoint_root(orders.sparkSession)
    monthly = known.groupBy("product_id", month).agg(F.sum("order_value").alias("value"), _units().alias("units")).checkpoint()
    months = monthly.agg(F.max("month") - F.min("month") + 1).first()[0] or 1
    units, squares = F.sum("units"), F.sum(F.col("units").cast("decimal(19,0)") * F.col("units"))
    # Deviation over mean, from whole numbers: both are divided by the number of months.
    spread = F.sqrt((squares * months - units.cast("decimal(19,0)") * units).cast("double"))
    totals = monthly.groupBy("product_id").agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(31,2)").alias("total_value"),
        F.round(F.try_divide(spread, units.cast("double")), 6).alias("variation"),
    )
    ranked = with_running_total(totals, "total_value", "product_id")
    everything = ranked.agg(F.sum("total_value")).first()[0]
    share = lambda c: F.try_divide(c.cast("double"), F.lit(float(everything or 0)))
    before, within = share(F.col("before")), share(F.col("before") + F.col("total_value"))
    return ranked.select(
        "product_id", "total_value", F.col("rank").alias("spend_rank"), within.alias("cumulative_share"),
        _class(before, SPEND_CLASSES, "C", lambda c, limit: c < limit).alias("spend_class"),
        "variation", _class(F.col("variation"), DEMAND_CLASSES, "Z", lambda c, limit: c <= limit).alias("demand_class"),
    )


def daily_demand(as_of: dt.date):
    """Units ordered per day over the 365 days that end with ``as_of``."""
    day = F.col("order_date").cast("date")
    recent = day.between(as_of - dt.timedelta(364), as_of) & ~(F.col("status").eqNullSafe("Cancelled"))
    return F.coalesce(F.sum(F.when(recent, F.col("quantity").cast("bigint"))), F.lit(0)) / F.lit(365.0)


def replenishment_plan(products: DataFrame, inventory: DataFrame, orders: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """For each product the level at which to reorder, by demand over its usual delivery
    time, and how many units stock and open orders fall short of it."""
    stock = inventory.where("product_id is not null").dropDuplicates(["record_id"]).groupBy("product_id").agg(_units("available_qty").alias("available_units"))
    is_open = F.col("actual_date").isNull() & ~F.col("status").isin("Cancelled", "Delivered")
    demand = orders.where("product_id is not null").groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(is_open, F.col("quantity").cast("bigint"))), F.lit(0)).alias("on_order_units"),
        daily_demand(as_of).alias("daily_demand"),
        F.avg(F.timestamp_diff("DAY", "order_date", "actual_date")).alias("lead_days"),
    )
    planned = F.col("daily_demand") * F.col("lead_days") + F.coalesce("safety_stock", F.lit(0))
    short = F.col("planned_reorder_point") - F.col("available_units") - F.col("on_order_units")
    return (
        products.where("product_id is not null").select("product_id", "reorder_point", "safety_stock")
        .join(stock, "product_id", "left").join(demand, "product_id", "left")
        .fillna({"available_units": 0, "on_order_units": 0, "daily_demand": 0.0})
        .withColumn("planned_reorder_point", planned)
        .select(
            "product_id", "reorder_point", "available_units", "on_order_units", "daily_demand",
            F.try_divide(F.col("available_units").cast("double"), "daily_demand").alias("cover_days"), "lead_days", "planned_reorder_point",
            F.when(short < 0, 0.0).otherwise(short).alias("shortfall_units"),
        )
    )


def sourcing_savings(orders: DataFrame, suppliers: DataFrame, products: DataFrame, min_orders: int = 3) -> DataFrame:
    """Per product the cheapest sound supplier, and what buying everything from there would
    have saved. Prices are averages over all orders, in whole ten-thousandths."""
    bought = orders.where((F.col("quantity") > 0) & (F.col("unit_price") > 0) & ~F.col("status").eqNullSafe("Cancelled"))
    known = suppliers.select("supplier_id", (F.col("is_active") & (F.col("risk_flag") == "Low")).alias("sound"))
    prices = (
        orders_of_known_products(bought, products).where("supplier_id is not null")
        .groupBy("product_id", "supplier_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("value"), _units().alias("units"))
        .join(known, "supplier_id")
        .withColumn("price", F.expr("cast((value * 20000 + units) div (units * 2) as bigint)"))
        .withColumn("qualifies", F.col("sound") & (F.col("n") >= min_orders))
    )
    best = prices.where("qualifies").groupBy("product_id").agg(F.min(F.struct("price", "supplier_id")).alias("best"))
    saving = F.when(F.col("price") > F.col("best.price"), (F.col("price") - F.col("best.price")).cast("decimal(19,0)") * F.col("units"))
    return (
        prices.join(best, "product_id").groupBy("product_id", "best")
        .agg(F.sum("value").cast("decimal(31,2)").alias("total_value"), F.coalesce(F.sum(saving), F.lit(0)).alias("saving"))
        .select(
            "product_id", F.col("best.supplier_id").alias("best_supplier_id"), (F.col("best.price") / 10000).alias("best_price"),
            "total_value", (F.col("saving").cast("double") / 10000).alias("potential_saving"),
        )
    )


def double_order_suspects(orders: DataFrame, max_days: int = 7) -> DataFrame:
    """Orders that repeat supplier, product and quantity of one at most ``max_days`` before."""
    live = orders.where("supplier_id is not null and product_id is not null and order_date is not null and quantity > 0 and not status <=> 'Cancelled'")
    alike = Window.partitionBy("supplier_id", "product_id", "quantity").orderBy("day", "order_id")
    rows = live.select("order_id", "supplier_id", "product_id", "quantity", F.to_date("order_date").alias("day"), "order_value")
    days = F.date_diff("day", F.lag("day").over(alike))
    return (
        rows.withColumns({"earlier_order_id": F.lag("order_id").over(alike), "days_apart": days})
        .where(F.col("days_apart") <= max_days)
        .select("order_id", "earlier_order_id", "supplier_id", "product_id", "quantity", "days_apart", "order_value")
    )


PRODUCT_ABC_XYZ_SQL_TAIL = """, known AS (
  SELECT o.*, order_year * 12 + order_month AS month FROM enrich_orders o JOIN clean_products p ON o.product_id = p.product_id
  WHERE order_year IS NOT NULL
), span AS (SELECT max(month) - min(month) + 1 AS months FROM known
), monthly AS (SELECT product_id, month, coalesce(sum(quantity), 0) AS units FROM known GROUP BY ALL
), steadiness AS (
  SELECT product_id, CASE WHEN sum(units) > 0 THEN round(sqrt(CAST(sum(CAST(units AS HUGEINT) * units) * any_value(months) - sum(units) * sum(units) AS DOUBLE))
         / CAST(sum(units) AS DOUBLE), 6) END AS variation
  FROM monthly, span GROUP BY product_id
), spend AS (
  SELECT product_id, CAST(coalesce(sum(order_value), 0) AS DECIMAL(31,2)) AS total_value FROM known GROUP BY product_id
), ranked AS (
  SELECT *, row_number() OVER w AS spend_rank, sum(total_value) OVER w AS upto, sum(total_value) OVER () AS everything
  FROM spend WINDOW w AS (ORDER BY total_value DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, total_value, spend_rank, CAST(upto AS DOUBLE) / nullif(CAST(everything AS DOUBLE), 0) AS cumulative_share,
       CASE WHEN CAST(upto - total_value AS DOUBLE) / nullif(CAST(everything AS DOUBLE), 0) < 0.80 THEN 'A'
            WHEN CAST(upto - total_value AS DOUBLE) / nullif(CAST(everything AS DOUBLE), 0) < 0.95 THEN 'B' ELSE 'C' END AS spend_class,
       variation, CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS demand_class
FROM ranked JOIN steadiness USING (product_id)"""

REPLENISHMENT_PLAN_SQL_TAIL = """, stock AS (
  SELECT product_id, sum(available_qty) AS available FROM (SELECT DISTINCT record_id, product_id, available_qty FROM enrich_inventory) GROUP BY product_id
), demand AS (
  SELECT product_id, sum(quantity) FILTER (actual_date IS NULL AND status NOT IN ('Cancelled', 'Delivered')) AS on_order,
         sum(quantity) FILTER (status IS DISTINCT FROM 'Cancelled' AND CAST(order_date AS DATE) BETWEEN DATE '2024-01-02' AND DATE '2024-12-31') / 365 AS daily,
         avg(date_sub('day', order_date, actual_date)) AS lead_days
  FROM enrich_orders GROUP BY product_id
), plan AS (
  SELECT p.product_id, reorder_point, CAST(coalesce(available, 0) AS BIGINT) AS available_units, CAST(coalesce(on_order, 0) AS BIGINT) AS on_order_units,
         coalesce(daily, 0) AS daily_demand, lead_days, coalesce(daily, 0) * lead_days + coalesce(safety_stock, 0) AS planned_reorder_point
  FROM clean_products p LEFT JOIN stock s ON p.product_id = s.product_id LEFT JOIN demand d ON p.product_id = d.product_id
  WHERE p.product_id IS NOT NULL
)
SELECT product_id, reorder_point, available_units, on_order_units, daily_demand, available_units / nullif(daily_demand, 0) AS cover_days, lead_days,
       planned_reorder_point, CASE WHEN planned_reorder_point IS NOT NULL THEN greatest(planned_reorder_point - available_units - on_order_units, 0) END AS shortfall_units
FROM plan"""

SOURCING_SAVINGS_SQL_TAIL = """, prices AS (
  SELECT o.product_id, o.supplier_id, sum(order_value) AS value, sum(quantity) AS units,
         (CAST(sum(order_value) * 100 AS HUGEINT) * 200 + sum(quantity)) // (2 * sum(quantity)) AS price,
         count(*) >= 3 AND any_value(is_active) AND any_value(risk_flag) = 'Low' AS qualifies
  FROM enrich_orders o JOIN clean_products p ON o.product_id = p.product_id JOIN flagged_suppliers s ON o.supplier_id = s.supplier_id
  WHERE quantity > 0 AND o.unit_price > 0 AND status IS DISTINCT FROM 'Cancelled'
  GROUP BY ALL
), best AS (
  SELECT DISTINCT ON (product_id) product_id, supplier_id AS best_supplier_id, price AS best FROM prices WHERE qualifies ORDER BY product_id, price, supplier_id
)
SELECT product_id, best_supplier_id, any_value(best) / 10000 AS best_price, CAST(sum(value) AS DECIMAL(31,2)) AS total_value,
       CAST(sum(greatest(price - best, 0) * units) AS DOUBLE) / 10000 AS potential_saving
FROM prices JOIN best USING (product_id) GROUP BY product_id, best_supplier_id"""

DOUBLE_ORDER_SUSPECTS_SQL_TAIL = """SELECT order_id, earlier_order_id, supplier_id, product_id, quantity, CAST(days AS INTEGER) AS days_apart, order_value
FROM (
  SELECT *, lag(order_id) OVER w AS earlier_order_id, CAST(order_date AS DATE) - lag(CAST(order_date AS DATE)) OVER w AS days
  FROM enrich_orders
  WHERE supplier_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND status IS DISTINCT FROM 'Cancelled'
  WINDOW w AS (PARTITION BY supplier_id, product_id, quantity ORDER BY CAST(order_date AS DATE), order_id)
) WHERE days <= 7"""

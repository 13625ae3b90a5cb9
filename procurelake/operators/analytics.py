"""Procurement, stock and delivery analyses beyond the nightly KPI tables.

Fact tables are reduced before they meet a dimension wherever the grouping
allows it (per product, per supplier and month), so joins and final groupings
see aggregated rows. Per-key "latest row" picks use a ``row_number() = 1``
window, which Spark limits map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions import normalise_id, parse_timestamp
from procurelake.functions.sql_text import sql_norm, sql_ts

LATE_ARRIVAL_DAYS = 7


def _elapsed_days(start: str | Column, end: str | Column) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("DAY", s, e).cast("int")


def duplicate_order_audit(raw_orders: DataFrame) -> DataFrame:
    """Orders stored more than once, with row, version and spelling counts and
    whether the status changed between the first and last version.

    Rows sharing an ``ingest_seq`` are copies, so the feed is first reduced to
    one row per (order, version) with a copy count; that step combines map-side,
    so a hot group of copies never reaches one reducer whole.
    """
    versions = (
        raw_orders.select(
            normalise_id("order_id").alias("order_id"),
            F.col("order_id").alias("spelling"),
            "ingest_seq",
            "status",
        )
        .groupBy("order_id", "ingest_seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("spelling").alias("spelling"), F.first("status").alias("status"))
    )
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.count_distinct("spelling").alias("n_spellings"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
            F.min_by("status", "ingest_seq").alias("_first_status"),
            F.max_by("status", "ingest_seq").alias("_last_status"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "order_id",
            F.col("n_rows").cast("bigint"),
            "n_versions",
            "n_spellings",
            "first_seq",
            "last_seq",
            (~F.col("_first_status").eqNullSafe(F.col("_last_status"))).alias("status_changed"),
        )
    )


def reorder_alerts(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Products whose available stock across all warehouses is below their
    reorder point, with the shortfall and how many warehouses hold stock."""
    stock = (
        inventory.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("available_qty").alias("_avail"),
            F.count_distinct(F.when(F.col("available_qty") > 0, F.col("warehouse_id"))).alias("_wh"),
        )
    )
    base = products.where(F.col("product_id").isNotNull() & F.col("reorder_point").isNotNull()).select(
        "product_id", "category", "reorder_point"
    )
    joined = base.join(stock, "product_id", "left").select(
        "product_id",
        "category",
        "reorder_point",
        F.coalesce("_avail", F.lit(0)).cast("bigint").alias("total_available"),
        F.coalesce("_wh", F.lit(0)).cast("bigint").alias("n_warehouses_stocked"),
    )
    return joined.where(F.col("total_available") < F.col("reorder_point")).select(
        "product_id",
        "category",
        "reorder_point",
        "total_available",
        (F.col("reorder_point") - F.col("total_available")).cast("bigint").alias("shortfall"),
        "n_warehouses_stocked",
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order`` (a group-limited window)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


STOCK_POSITION_COLUMNS = [
    "product_id", "warehouse_id", "record_id", "last_updated", "quantity_on_hand", "quantity_reserved",
]


def stock_position_latest(inventory: DataFrame) -> DataFrame:
    """Per (product, warehouse) the most recently updated stock row; a null
    update time is oldest and ties go to the larger record id."""
    rows = inventory.where(F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull())
    return latest_per_key(
        rows.select(*STOCK_POSITION_COLUMNS),
        ["product_id", "warehouse_id"],
        [F.col("last_updated").desc_nulls_last(), F.col("record_id").desc()],
    )


def warehouse_capacity_pressure(warehouses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units on hand per warehouse against its capacity; stock rows of unknown
    warehouses are ignored."""
    on_hand = (
        inventory.where(F.col("warehouse_id").isNotNull())
        .groupBy("warehouse_id")
        .agg(F.sum("quantity_on_hand").alias("_on_hand"))
    )
    return warehouses.join(on_hand, "warehouse_id", "left").select(
        "warehouse_id",
        "capacity_units",
        "utilization_pct",
        F.coalesce("_on_hand", F.lit(0)).cast("bigint").alias("total_on_hand"),
        F.try_divide(
            F.coalesce("_on_hand", F.lit(0)).cast("double"),
            F.when(F.col("capacity_units") != 0, F.col("capacity_units")).cast("double"),
        ).alias("on_hand_ratio"),
    )


def _known_orders(orders: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose supplier and product both match a cleaned dimension row
    (semi-joins; null ids never match)."""
    sup = suppliers.select("supplier_id").where(F.col("supplier_id").isNotNull())
    prod = products.select("product_id").where(F.col("product_id").isNotNull())
    return orders.join(sup, "supplier_id", "left_semi").join(prod, "product_id", "left_semi")


def single_source_products(orders: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Products bought from exactly one known supplier, with that supplier, the
    order count and the spend. "Exactly one" is min = max of the supplier id,
    which needs no distinct aggregation."""
    known = _known_orders(orders.select("product_id", "supplier_id", "order_value"), suppliers, products)
    return (
        known.groupBy("product_id")
        .agg(
            F.min("supplier_id").alias("supplier_id"),
            F.max("supplier_id").alias("_max_sid"),
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("order_value").alias("total_value"),
        )
        .where(F.col("supplier_id") == F.col("_max_sid"))
        .select("product_id", "supplier_id", "n_orders", "total_value")
    )


def category_spend_quarterly(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order value, freight and order count per category and quarter.

    Orders are first reduced to one row per (year, quarter, product); only then
    is the category attached and the final grouping made.
    """
    per_product = (
        orders.where(F.col("order_year").isNotNull())
        .groupBy("order_year", "order_quarter", "product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("order_value").alias("v"),
            F.sum("freight_cost").alias("f"),
        )
    )
    cat = products.where(F.col("product_id").isNotNull()).select("product_id", "category")
    return (
        per_product.join(cat, "product_id", "left")
        .groupBy("order_year", "order_quarter", "category")
        .agg(
            F.sum("n").cast("bigint").alias("n_orders"),
            F.sum("v").cast("decimal(31,2)").alias("total_value"),
            F.sum("f").cast("decimal(20,2)").alias("total_freight"),
        )
    )


def supplier_lead_time_drift(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Quoted lead time of each supplier against the observed whole days from
    order to delivery."""
    observed = (
        orders.where(F.col("order_date").isNotNull() & F.col("actual_date").isNotNull())
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.avg(_elapsed_days("order_date", "actual_date")).alias("observed_lead_days"),
        )
    )
    quoted = suppliers.select("supplier_id", F.col("lead_time_days").alias("quoted_lead_days"))
    return observed.join(quoted, "supplier_id").select(
        "supplier_id",
        "n_orders",
        "quoted_lead_days",
        "observed_lead_days",
        (F.col("observed_lead_days") - F.col("quoted_lead_days")).alias("drift_days"),
    )


def carrier_supplier_delay_matrix(orders: DataFrame) -> DataFrame:
    """Late share and mean lateness for each (carrier, supplier) pair."""
    delay = F.col("delay_days")
    return (
        orders.where(F.col("carrier").isNotNull() & F.col("supplier_id").isNotNull())
        .groupBy("carrier", "supplier_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count("delay_days").alias("n_with_delay"),
            F.count_if(delay > 0).alias("late_orders"),
            F.avg(F.when(delay > 0, delay)).alias("avg_late_delay"),
        )
        .select(
            "carrier",
            "supplier_id",
            "n_orders",
            "n_with_delay",
            "late_orders",
            F.try_divide(
                F.col("late_orders").cast("double"), F.when(F.col("n_with_delay") > 0, F.col("n_with_delay"))
            ).alias("late_share"),
            "avg_late_delay",
        )
    )


def spend_by_risk_monthly(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Monthly order value per supplier risk level and its share of the month;
    orders of unknown suppliers form the level Unknown."""
    per_supplier = (
        orders.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull())
        .groupBy("order_year", "order_month", "supplier_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("order_value").alias("v"))
    )
    risk = suppliers.where(F.col("supplier_id").isNotNull()).select("supplier_id", "risk_flag")
    per_risk = (
        per_supplier.join(risk, "supplier_id", "left")
        .withColumn("risk_flag", F.coalesce("risk_flag", F.lit("Unknown")))
        .groupBy("order_year", "order_month", "risk_flag")
        .agg(
            F.sum("n").cast("bigint").alias("n_orders"),
            F.coalesce(F.sum("v"), F.lit(0)).cast("decimal(31,2)").alias("total_value"),
        )
    )
    month_total = F.sum("total_value").over(Window.partitionBy("order_year", "order_month"))
    return per_risk.withColumn(
        "value_share",
        F.try_divide(F.col("total_value").cast("double"), F.when(month_total != 0, month_total).cast("double")),
    )


def status_consistency_check(orders: DataFrame) -> DataFrame:
    """Orders whose exact status contradicts their delivery date."""
    status, actual = F.col("status"), F.col("actual_date")
    issue = (
        F.when((status == "Delivered") & actual.isNull(), "delivered_without_date")
        .when(status.isin("In Transit", "Pending") & actual.isNotNull(), "open_with_date")
        .when((status == "Cancelled") & actual.isNotNull(), "cancelled_with_date")
    )
    return orders.select("order_id", "status", "actual_date", issue.alias("issue")).where(F.col("issue").isNotNull())


def supplier_otif_rolling_3m(supplier_kpis: DataFrame) -> DataFrame:
    """On-time rate per supplier over each month and the two calendar months
    before it. The window holds one supplier's monthly rows (a few dozen), so a
    hot supplier does not make a large partition."""
    month_index = F.col("order_year") * 12 + F.col("order_month") - 1
    w = Window.partitionBy("supplier_id").orderBy("_m").rangeBetween(-2, 0)
    return (
        supplier_kpis.withColumn("_m", month_index)
        .select(
            "supplier_id",
            "order_year",
            "order_month",
            F.sum("total_orders").over(w).cast("bigint").alias("rolling_orders"),
            F.sum("on_time_orders").over(w).cast("bigint").alias("rolling_on_time"),
        )
        .withColumn("rolling_otif", F.col("rolling_on_time") / F.col("rolling_orders"))
    )


def product_stock(inventory: DataFrame) -> DataFrame:
    """Summed non-null available quantity per non-null product id."""
    return (
        inventory.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("available_qty"), F.lit(0)).alias("stock"))
    )


def fill_rate_by_month(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Monthly share of non-cancelled orders whose product's available stock
    covers the ordered quantity."""
    eligible = orders.where(
        F.col("order_year").isNotNull()
        & F.col("order_month").isNotNull()
        & ~F.col("status").eqNullSafe(F.lit("Cancelled"))
    )
    stock = product_stock(inventory)
    filled = F.col("quantity").isNotNull() & (F.col("quantity") <= F.coalesce("stock", F.lit(0)))
    return (
        eligible.join(stock, "product_id", "left")
        .groupBy("order_year", "order_month")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(filled).alias("filled_orders"))
        .withColumn("fill_rate", F.col("filled_orders") / F.col("n_orders"))
    )


def late_arrival_report(raw_orders: DataFrame) -> DataFrame:
    """Per arrival month: feed rows, rows without a usable order date, rows that
    arrived more than seven days after the order date, and the worst lateness."""
    rows = raw_orders.select("received_at", parse_timestamp("order_date").alias("_od"))
    lateness = _elapsed_days("_od", "received_at")
    late = F.col("received_at") > F.col("_od") + F.expr(f"INTERVAL {LATE_ARRIVAL_DAYS} DAYS")
    return (
        rows.groupBy(
            F.year("received_at").alias("arrival_year"), F.month("received_at").alias("arrival_month")
        )
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_od").isNull()).alias("undated_rows"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
            F.max(lateness).alias("max_lateness_days"),
        )
    )


def kpi_scorecard(orders: DataFrame, inventory: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Six headline KPIs against their targets, unrounded; a null value is not
    met. There is one global aggregate per source (orders, stock rows, stock per
    product, suppliers, fillable orders), each used as a scalar subquery, so
    only a handful of numbers leave the executors."""
    stock = product_stock(inventory)

    def share(cond: Column) -> Column:
        return F.try_divide(F.count_if(cond), F.count(F.lit(1)))

    o = orders.agg(
        F.struct(
            share(F.col("is_on_time")).alias("otif"),
            F.sum("quantity").cast("double").alias("units"),
            F.avg(F.when(F.col("delay_days") > 0, F.col("delay_days"))).alias("late_delay"),
        )
    ).scalar()
    mean_on_hand = inventory.agg(F.avg("quantity_on_hand")).scalar()
    stockout = stock.agg(share(F.col("stock") == 0)).scalar()
    critical = suppliers.agg(share(F.col("risk_flag") == "Critical")).scalar()
    fill = (
        orders.where(~F.col("status").eqNullSafe(F.lit("Cancelled")))
        .join(stock, "product_id", "left")
        .agg(share(F.col("quantity").isNotNull() & (F.col("quantity") <= F.coalesce("stock", F.lit(0)))))
        .scalar()
    )
    targets = [
        ("otif", o["otif"], 0.90, ">="),
        ("inventory_turnover", F.try_divide(o["units"], mean_on_hand), 6.0, ">="),
        ("stockout_pct", stockout, 0.05, "<"),
        ("avg_late_delay", o["late_delay"], 3.0, "<"),
        ("critical_suppliers", critical, 0.10, "<"),
        ("fill_rate", fill, 0.95, ">="),
    ]
    rows = []
    for name, value, target, op in targets:
        v = value.cast("double")
        met = v >= target if op == ">=" else v < target
        rows.append(
            F.struct(
                F.lit(name).alias("kpi"),
                v.alias("value"),
                F.lit(target).alias("target"),
                F.coalesce(met, F.lit(False)).alias("met"),
            )
        )
    return orders.sparkSession.range(1).select(F.inline(F.array(*rows)))


DUPLICATE_ORDER_AUDIT_SQL_TAIL = f"""SELECT order_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT ingest_seq) AS BIGINT) AS n_versions,
       CAST(count(DISTINCT spelling) AS BIGINT) AS n_spellings,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       arg_min_null(status, ingest_seq) IS DISTINCT FROM arg_max_null(status, ingest_seq) AS status_changed
FROM (SELECT {sql_norm('order_id')} AS order_id, order_id AS spelling, ingest_seq, status FROM purchase_orders)
GROUP BY order_id HAVING count(*) > 1"""

REORDER_ALERTS_SQL_TAIL = """SELECT p.product_id, p.category, p.reorder_point,
       CAST(coalesce(s.avail, 0) AS BIGINT) AS total_available,
       CAST(p.reorder_point - coalesce(s.avail, 0) AS BIGINT) AS shortfall,
       CAST(coalesce(s.wh, 0) AS BIGINT) AS n_warehouses_stocked
FROM clean_products p LEFT JOIN (
  SELECT product_id, sum(available_qty) AS avail,
         count(DISTINCT CASE WHEN available_qty > 0 THEN warehouse_id END) AS wh
  FROM enrich_inventory WHERE product_id IS NOT NULL GROUP BY product_id
) s ON p.product_id = s.product_id
WHERE p.product_id IS NOT NULL AND p.reorder_point IS NOT NULL
  AND coalesce(s.avail, 0) < p.reorder_point"""

STOCK_POSITION_LATEST_SQL_TAIL = """SELECT product_id, warehouse_id, record_id, last_updated, quantity_on_hand,
       quantity_reserved
FROM clean_inventory WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id
                           ORDER BY last_updated DESC NULLS LAST, record_id DESC) = 1"""

WAREHOUSE_CAPACITY_PRESSURE_SQL_TAIL = """SELECT w.warehouse_id, w.capacity_units, w.utilization_pct,
       CAST(coalesce(s.on_hand, 0) AS BIGINT) AS total_on_hand,
       coalesce(s.on_hand, 0) / nullif(w.capacity_units, 0) AS on_hand_ratio
FROM warehouses w LEFT JOIN (
  SELECT warehouse_id, sum(quantity_on_hand) AS on_hand FROM clean_inventory GROUP BY warehouse_id
) s ON w.warehouse_id = s.warehouse_id"""

SINGLE_SOURCE_PRODUCTS_SQL_TAIL = """SELECT product_id, min(supplier_id) AS supplier_id,
       CAST(count(*) AS BIGINT) AS n_orders, CAST(sum(order_value) AS DECIMAL(31,2)) AS total_value
FROM enrich_orders
WHERE product_id IN (SELECT product_id FROM clean_products)
  AND supplier_id IN (SELECT supplier_id FROM flagged_suppliers)
GROUP BY product_id HAVING count(DISTINCT supplier_id) = 1"""

CATEGORY_SPEND_QUARTERLY_SQL_TAIL = """SELECT o.order_year, o.order_quarter, p.category,
       CAST(count(*) AS BIGINT) AS n_orders,
       CAST(sum(o.order_value) AS DECIMAL(31,2)) AS total_value,
       CAST(sum(o.freight_cost) AS DECIMAL(20,2)) AS total_freight
FROM enrich_orders o LEFT JOIN clean_products p ON o.product_id = p.product_id
WHERE o.order_year IS NOT NULL
GROUP BY o.order_year, o.order_quarter, p.category"""

SUPPLIER_LEAD_TIME_DRIFT_SQL_TAIL = """SELECT o.supplier_id, CAST(count(*) AS BIGINT) AS n_orders,
       s.lead_time_days AS quoted_lead_days,
       avg(date_sub('day', o.order_date, o.actual_date)) AS observed_lead_days,
       avg(date_sub('day', o.order_date, o.actual_date)) - s.lead_time_days AS drift_days
FROM enrich_orders o JOIN flagged_suppliers s ON o.supplier_id = s.supplier_id
WHERE o.order_date IS NOT NULL AND o.actual_date IS NOT NULL
GROUP BY o.supplier_id, s.lead_time_days"""

CARRIER_SUPPLIER_DELAY_MATRIX_SQL_TAIL = """SELECT carrier, supplier_id, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(delay_days) AS BIGINT) AS n_with_delay,
       CAST(count_if(coalesce(delay_days > 0, false)) AS BIGINT) AS late_orders,
       count_if(coalesce(delay_days > 0, false)) / nullif(count(delay_days), 0) AS late_share,
       avg(CASE WHEN delay_days > 0 THEN delay_days END) AS avg_late_delay
FROM enrich_orders WHERE carrier IS NOT NULL AND supplier_id IS NOT NULL
GROUP BY carrier, supplier_id"""

SPEND_BY_RISK_MONTHLY_SQL_TAIL = """SELECT order_year, order_month, risk_flag, n_orders, total_value,
       CAST(total_value AS DOUBLE)
         / nullif(CAST(sum(total_value) OVER (PARTITION BY order_year, order_month) AS DOUBLE), 0) AS value_share
FROM (
  SELECT o.order_year, o.order_month, coalesce(s.risk_flag, 'Unknown') AS risk_flag,
         CAST(count(*) AS BIGINT) AS n_orders,
         CAST(coalesce(sum(o.order_value), 0) AS DECIMAL(31,2)) AS total_value
  FROM enrich_orders o LEFT JOIN flagged_suppliers s ON o.supplier_id = s.supplier_id
  WHERE o.order_year IS NOT NULL AND o.order_month IS NOT NULL
  GROUP BY ALL
)"""

STATUS_CONSISTENCY_CHECK_SQL_TAIL = """SELECT order_id, status, actual_date,
       CASE WHEN status = 'Delivered' AND actual_date IS NULL THEN 'delivered_without_date'
            WHEN status IN ('In Transit', 'Pending') AND actual_date IS NOT NULL THEN 'open_with_date'
            WHEN status = 'Cancelled' AND actual_date IS NOT NULL THEN 'cancelled_with_date' END AS issue
FROM enrich_orders
WHERE (status = 'Delivered' AND actual_date IS NULL)
   OR (status IN ('In Transit', 'Pending', 'Cancelled') AND actual_date IS NOT NULL)"""

SUPPLIER_OTIF_ROLLING_3M_SQL_TAIL = """SELECT a.supplier_id, a.order_year, a.order_month,
       CAST(sum(b.total_orders) AS BIGINT) AS rolling_orders,
       CAST(sum(b.on_time_orders) AS BIGINT) AS rolling_on_time,
       sum(b.on_time_orders) / sum(b.total_orders) AS rolling_otif
FROM supplier_kpis a JOIN supplier_kpis b
  ON a.supplier_id = b.supplier_id
 AND (b.order_year * 12 + b.order_month) BETWEEN (a.order_year * 12 + a.order_month) - 2
                                             AND (a.order_year * 12 + a.order_month)
GROUP BY a.supplier_id, a.order_year, a.order_month"""

FILL_RATE_BY_MONTH_SQL_TAIL = """SELECT o.order_year, o.order_month, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count_if(o.quantity IS NOT NULL AND o.quantity <= coalesce(s.stock, 0)) AS BIGINT) AS filled_orders,
       count_if(o.quantity IS NOT NULL AND o.quantity <= coalesce(s.stock, 0)) / count(*) AS fill_rate
FROM enrich_orders o LEFT JOIN (
  SELECT product_id, coalesce(sum(available_qty), 0) AS stock FROM enrich_inventory
  WHERE product_id IS NOT NULL GROUP BY product_id
) s ON o.product_id = s.product_id
WHERE o.order_year IS NOT NULL AND o.order_month IS NOT NULL AND o.status IS DISTINCT FROM 'Cancelled'
GROUP BY o.order_year, o.order_month"""

LATE_ARRIVAL_REPORT_SQL_TAIL = f"""SELECT CAST(year(received_at) AS INTEGER) AS arrival_year,
       CAST(month(received_at) AS INTEGER) AS arrival_month,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if(od IS NULL) AS BIGINT) AS undated_rows,
       CAST(count_if(received_at > od + INTERVAL 7 DAY) AS BIGINT) AS late_rows,
       CAST(max(date_sub('day', od, received_at)) AS INTEGER) AS max_lateness_days
FROM (SELECT received_at, {sql_ts('order_date')} AS od FROM purchase_orders)
GROUP BY ALL"""

KPI_SCORECARD_SQL_TAIL = """, stock AS (
  SELECT product_id, coalesce(sum(available_qty), 0) AS stock FROM enrich_inventory
  WHERE product_id IS NOT NULL GROUP BY product_id
), v AS (
  SELECT (SELECT count_if(is_on_time) / count(*) FROM enrich_orders) AS otif,
         (SELECT CAST(sum(quantity) AS DOUBLE) FROM enrich_orders)
           / (SELECT avg(quantity_on_hand) FROM enrich_inventory) AS turnover,
         (SELECT count_if(stock = 0) / count(*) FROM stock) AS stockout,
         (SELECT avg(delay_days) FROM enrich_orders WHERE delay_days > 0) AS late_delay,
         (SELECT count_if(risk_flag = 'Critical') / count(*) FROM flagged_suppliers) AS critical,
         (SELECT count_if(o.quantity IS NOT NULL AND o.quantity <= coalesce(s.stock, 0)) / count(*)
            FROM enrich_orders o LEFT JOIN stock s ON o.product_id = s.product_id
           WHERE o.status IS DISTINCT FROM 'Cancelled') AS fill
)
SELECT 'otif' AS kpi, otif AS value, 0.90 AS target, coalesce(otif >= 0.90, false) AS met FROM v
UNION ALL SELECT 'inventory_turnover', turnover, 6.0, coalesce(turnover >= 6.0, false) FROM v
UNION ALL SELECT 'stockout_pct', stockout, 0.05, coalesce(stockout < 0.05, false) FROM v
UNION ALL SELECT 'avg_late_delay', late_delay, 3.0, coalesce(late_delay < 3.0, false) FROM v
UNION ALL SELECT 'critical_suppliers', critical, 0.10, coalesce(critical < 0.10, false) FROM v
UNION ALL SELECT 'fill_rate', fill, 0.95, coalesce(fill >= 0.95, false) FROM v"""

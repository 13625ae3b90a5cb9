"""How records change after their first delivery: the history of each supplier, and
monthly delivery KPIs before and after order revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions import normalise_id, parse_timestamp
from procurelake.functions.sql_text import sql_clip, sql_date, sql_flag, sql_nan_null, sql_norm, sql_title
from procurelake.operators.cleaning import supplier_rows, typed_order_rows
from procurelake.operators.enrichment import enrich_orders, flag_suppliers
from procurelake.operators.kpis import ratio4


def supplier_history(raw: DataFrame) -> DataFrame:
    """Every version of each supplier, from the row that brought it (``from_seq``) to the
    one that replaced it (``to_seq``). Rows that change nothing after cleaning make no
    version. Versions are told apart by comparing each row with the one before it."""
    rows = raw.withColumn("supplier_id", normalise_id("supplier_id")).dropDuplicates(["supplier_id", "ingest_seq"])
    cleaned = flag_suppliers(supplier_rows(rows, "ingest_seq"))
    attributes = [c for c in cleaned.columns if c not in ("supplier_id", "ingest_seq")]
    in_order = Window.partitionBy("supplier_id").orderBy("from_seq")
    content = F.struct(*attributes)
    changed = F.lag("from_seq").over(in_order).isNull() | ~F.lag(content).over(in_order).eqNullSafe(content)
    versions = cleaned.withColumnRenamed("ingest_seq", "from_seq").withColumn("changed", changed).where("changed")
    following = F.lead("from_seq").over(in_order)
    return versions.select(
        "supplier_id", F.row_number().over(in_order).alias("version"), "from_seq", following.alias("to_seq"), following.isNull().alias("is_current"), *attributes
    )


def restated_delivery_kpis(raw_orders: DataFrame) -> DataFrame:
    """Delivery KPIs per month by each order's first row and by its latest, and how many
    orders of the month changed status or delivery date in between.

    One pass over the feed finds both rows of every order. Copies and versions in between
    go before the shuffle, and both versions are counted in one aggregation."""
    row = F.struct("ingest_seq", *[c for c in raw_orders.columns if c not in ("ingest_seq", "order_id")])
    both = raw_orders.withColumn("order_id", normalise_id("order_id")).groupBy("order_id").agg(F.min(row).alias("first"), F.max(row).alias("latest"))
    changed = ~F.col("first.status").eqNullSafe(F.col("latest.status")) | ~parse_timestamp("first.actual_date").eqNullSafe(parse_timestamp("latest.actual_date"))
    rows = both.select("order_id", changed.alias("changed"), F.posexplode(F.array("first", "latest")).alias("version", "row"))
    orders = enrich_orders(typed_order_rows(rows.select("order_id", "changed", "version", "row.*"), key_normalised=True, keep=("changed", "version")))

    counts, shown = [], []
    for version, name in enumerate(("first", "latest")):
        own = F.col("version") == version
        n, delivered, cancelled = (f"{name}_{c}" for c in ("orders", "delivered", "cancelled"))
        counts += [
            F.count_if(own).alias(n),
            *(F.count_if(own & (F.col("status") == s)).alias(c) for c, s in ((delivered, "Delivered"), (cancelled, "Cancelled"))),
            F.avg(F.when(own, F.col("delay_days"))).alias(f"{name}_avg_delay_days"),
        ]
        present = lambda c, n=n: F.when(F.col(n) > 0, c)
        shown.append([present(F.col(n)).alias(n), present(F.col(delivered)).alias(delivered), present(F.col(cancelled)).alias(cancelled), ratio4(delivered, n).alias(f"{name}_delivery_rate"), F.col(f"{name}_avg_delay_days")])
    monthly = orders.where("order_year is not null").groupBy("order_year", "order_month").agg(*counts, F.count_if((F.col("version") == 0) & F.col("changed")).alias("revised_orders"))
    return monthly.select("order_year", "order_month", *(c for pair in zip(*shown, strict=True) for c in pair), "revised_orders")


SUPPLIER_HISTORY_SQL_TAIL = f""", supplier_rows AS (
  SELECT DISTINCT ingest_seq, {sql_norm('supplier_id')} AS supplier_id, {sql_title('supplier_name')} AS supplier_name, region, tier,
         {sql_clip(sql_nan_null('rating'), 0.0, 5.0)} AS rating, {sql_clip(sql_nan_null('on_time_rate'), 0.0, 1.0)} AS on_time_rate,
         {sql_clip(sql_nan_null('defect_rate'), 0.0, 1.0)} AS defect_rate, lead_time_days,
         {sql_date('contract_start')} AS contract_start, {sql_flag('is_active')} AS is_active
  FROM suppliers
), marked AS (
  SELECT *, (supplier_name, region, tier, rating, on_time_rate, defect_rate, lead_time_days, contract_start, is_active) AS content,
         lag(content) OVER w IS DISTINCT FROM content OR row_number() OVER w = 1 AS changed
  FROM supplier_rows WINDOW w AS (PARTITION BY supplier_id ORDER BY ingest_seq)
)
SELECT supplier_id, CAST(row_number() OVER w AS INTEGER) AS version, ingest_seq AS from_seq, lead(ingest_seq) OVER w AS to_seq,
       lead(ingest_seq) OVER w IS NULL AS is_current, supplier_name, region, tier, rating, on_time_rate, defect_rate, lead_time_days,
       contract_start, is_active,
       CASE WHEN defect_rate > 0.05 AND on_time_rate < 0.70 THEN 'Critical' WHEN defect_rate > 0.05 THEN 'High'
            WHEN on_time_rate < 0.70 THEN 'Medium' ELSE 'Low' END AS risk_flag
FROM marked WHERE changed WINDOW w AS (PARTITION BY supplier_id ORDER BY ingest_seq)"""

_MONTHLY = """SELECT year(order_date) AS order_year, month(order_date) AS order_month, count(*) AS n,
         count_if(coalesce(status = 'Delivered', false)) AS delivered, count_if(coalesce(status = 'Cancelled', false)) AS cancelled,
         avg(greatest(date_sub('day', expected_date, actual_date), 0)) FILTER (expected_date IS NOT NULL AND actual_date IS NOT NULL) AS delay,
         round_even(delivered / n * 10000, 0) / 10000 AS rate, count_if(changed) AS revised
  FROM versions WHERE order_date IS NOT NULL AND ingest_seq = """
RESTATED_DELIVERY_KPIS_SQL_TAIL = f""", ends AS (
  SELECT order_id, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq FROM typed_order_rows GROUP BY order_id
), latest AS (
  SELECT DISTINCT ON (order_id) order_id, status, actual_date FROM typed_order_rows ORDER BY order_id, ingest_seq DESC
), versions AS (
  SELECT DISTINCT r.*, first_seq, last_seq, r.status IS DISTINCT FROM l.status OR r.actual_date IS DISTINCT FROM l.actual_date AS changed
  FROM typed_order_rows r JOIN ends USING (order_id) JOIN latest l USING (order_id)
), first AS (
  {_MONTHLY}first_seq GROUP BY ALL
), last AS (
  {_MONTHLY}last_seq GROUP BY ALL
)
SELECT CAST(coalesce(f.order_year, l.order_year) AS INTEGER) AS order_year, CAST(coalesce(f.order_month, l.order_month) AS INTEGER) AS order_month,
       f.n AS first_orders, l.n AS latest_orders, f.delivered AS first_delivered, l.delivered AS latest_delivered,
       f.cancelled AS first_cancelled, l.cancelled AS latest_cancelled, f.rate AS first_delivery_rate, l.rate AS latest_delivery_rate,
       f.delay AS first_avg_delay_days, l.delay AS latest_avg_delay_days, coalesce(f.revised, 0) AS revised_orders
FROM first f FULL JOIN last l ON f.order_year = l.order_year AND f.order_month = l.order_month"""

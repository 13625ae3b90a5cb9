"""Runnable jobs: each takes a SparkSession and the folder holding the raw
feeds (``<data_dir>/<feed>.parquet``) and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in ``procurelake.operators`` and take DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.operators import (
    analytics,
    approximate,
    cleaning,
    clusters,
    dashboard,
    enrichment,
    forecasting,
    kpis,
    planning,
    profile,
    purchasing,
    quality,
    receipts,
    reports,
    versions,
)
from procurelake.operators.enrichment import DEFAULTS, Thresholds
from procurelake.operators.star_schema import write_star_schema
from procurelake.plans import incremental, pipeline, upsert
from procurelake.streaming import order_streams
from procurelake.plans.curation import CURATED_ORDER, CURATED_WITH, curate
from procurelake.session import new_run_dir
from procurelake.sources import feeds as feed_io
from procurelake.sources import sinks

REPORT_YEAR = 2023


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return feed_io.load_feeds(spark, data_dir)


def _curated(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS) -> dict[str, DataFrame]:
    return curate(_feeds(spark, data_dir), thresholds)


# Cleaning and enrichment ---------------------------------------------------


def clean_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned suppliers, one row per normalised id."""
    return cleaning.clean_suppliers(feed_io.read_feed(spark, data_dir, "suppliers"))


def flag_supplier_risk(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    """Risk class of each cleaned supplier."""
    return _curated(spark, data_dir, thresholds)["suppliers"].select("supplier_id", "risk_flag")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned products, one row per normalised id."""
    return cleaning.clean_products(feed_io.read_feed(spark, data_dir, "products"))


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned stock rows, all kept."""
    return cleaning.clean_inventory(feed_io.read_feed(spark, data_dir, "inventory"))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders, the original version of each."""
    return cleaning.clean_orders(feed_io.read_feed(spark, data_dir, "purchase_orders"))


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders with value, delay, flags and calendar fields."""
    return _curated(spark, data_dir)["orders"]


def enrich_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned stock rows with product levels, availability and value."""
    return _curated(spark, data_dir)["inventory"]


# KPI tables ---------------------------------------------------------------


def supplier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly performance per supplier: orders, value, delay, on-time and critical counts, freight
    and on-time rate, with the supplier's name, region, tier and risk."""
    return _curated(spark, data_dir)["supplier_kpis"]


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse: distinct products, stock value, low-stock and stocked-out rows, mean on-hand
    quantity and stocked-out rows per product."""
    return _curated(spark, data_dir)["inventory_kpis"]


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delivery trend: orders, delivered, delayed and cancelled counts, mean delay, order
    value, delivery and cancellation rates."""
    return _curated(spark, data_dir)["delivery_kpis"]


# Validation ---------------------------------------------------------------


def _cleaned(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    f = _feeds(spark, data_dir)
    return {
        "orders": cleaning.clean_orders(f["purchase_orders"]),
        "suppliers": cleaning.clean_suppliers(f["suppliers"]),
        "products": cleaning.clean_products(f["products"]),
        "inventory": cleaning.clean_inventory(f["inventory"]),
    }


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders whose supplier or product matches no cleaned supplier or product (two rows,
    zeros kept)."""
    c = _cleaned(spark, data_dir)
    return quality.check_references(c["orders"], c["suppliers"], c["products"])


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls after cleaning in order date and quantity and in stock product and on-hand quantity
    (four rows)."""
    c = _cleaned(spark, data_dir)
    return quality.check_nulls(c["orders"], c["inventory"])


def check_negative_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative on-hand rows in the raw stock feed, before cleaning floors them."""
    return quality.check_negative_stock(feed_io.read_feed(spark, data_dir, "inventory"))


def validation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly checks, one row per check that found rows; each is logged as a warning."""
    c = _cleaned(spark, data_dir)
    issues = quality.validation_issues(c["orders"], c["suppliers"], c["products"], c["inventory"]).persist()
    quality.log_issues(issues)
    return issues


def validation_issue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing order or stock row with the check it fails, for data owners to correct."""
    c = _cleaned(spark, data_dir)
    return quality.validation_issue_rows(c["orders"], c["suppliers"], c["products"], c["inventory"])


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the star schema's keys, references, not-null and range rules on the curated
    tables."""
    return quality.audit_constraints(_curated(spark, data_dir))


# Reports ------------------------------------------------------------------


def top_suppliers_by_value(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the highest order value in ``year``, with counts, delay and
    on-time rate."""
    t = _curated(spark, data_dir)
    return reports.top_suppliers_by_value(t["orders"], t["suppliers"], year=year, k=k)


def delivery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly delivery KPIs as a report: rates as percentages, rounded, in date order."""
    return reports.delivery_trend(_curated(spark, data_dir)["delivery_kpis"])


def warehouse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock health per warehouse with city and utilisation, worst stockout share first."""
    t = _curated(spark, data_dir)
    return reports.warehouse_health(t["inventory_kpis"], t["warehouses"])


def supplier_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active suppliers per risk level with mean on-time and defect percentages and mean lead time."""
    return reports.supplier_risk_summary(_curated(spark, data_dir)["suppliers"])


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered against mean stock on hand per product category."""
    t = _curated(spark, data_dir)
    return reports.inventory_turnover(t["products"], t["orders"], t["inventory"])


def critical_delayed_orders(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` open orders with the longest critical delays, with supplier and product names."""
    t = _curated(spark, data_dir)
    return reports.critical_delayed_orders(t["orders"], t["suppliers"], t["products"], k=k)


def carrier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly shipments, freight spend, mean freight and mean delay per carrier."""
    return reports.carrier_spend(_curated(spark, data_dir)["orders"])


# Dashboard ----------------------------------------------------------------


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years the dashboard offers, the latest marked as the default."""
    return dashboard.available_years(_curated(spark, data_dir)["delivery_kpis"])


def available_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier regions offered as a dashboard filter, as stored."""
    return dashboard.available_regions(clean_suppliers(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Headline cards for one year, by default the latest: orders, value, cancellations, mean monthly delivery rate
    and delay, gap to the 90% target."""
    return dashboard.yearly_summary(_curated(spark, data_dir)["delivery_kpis"], year)


def monthly_volume(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Orders and delivery rate per month of one year, by default the latest, with month labels."""
    return dashboard.monthly_volume(_curated(spark, data_dir)["delivery_kpis"], year)


def risk_distribution(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    """Count and share of suppliers per risk level, inactive suppliers included; of all regions or one."""
    return dashboard.risk_distribution(_curated(spark, data_dir)["suppliers"], region=region)


def warehouse_stockout_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouses by stockout share, lowest first."""
    return dashboard.warehouse_stockout_ranking(_curated(spark, data_dir)["inventory_kpis"])


def top_suppliers_by_otif(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the best mean monthly on-time rate, in chart order."""
    return dashboard.top_suppliers_by_otif(_curated(spark, data_dir)["supplier_kpis"], k=k)


def table_preview(spark: SparkSession, data_dir: str, name: str = "orders", n: int = 500) -> DataFrame:
    """The first ``n`` rows of a curated table by its key, each with the table's total row count."""
    return dashboard.table_preview(_curated(spark, data_dir), name, n=n)


# Sources ------------------------------------------------------------------


def extract_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each of the five raw feeds; a missing feed is an error naming it."""
    return feed_io.extract_sources(spark, data_dir)


def read_source_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed with dates and money parsed leniently, every stored row kept."""
    return feed_io.read_source_typed(spark, data_dir, "purchase_orders")



# Analyses -----------------------------------------------------------------


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders stored more than once, with row, version and spelling counts and whether the status
    changed."""
    return analytics.duplicate_order_audit(feed_io.read_feed(spark, data_dir, "purchase_orders"))


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose available stock across all warehouses is below their reorder point."""
    t = _curated(spark, data_dir)
    return analytics.reorder_alerts(t["products"], t["inventory"])


def stock_position_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently updated stock row per product and warehouse."""
    return analytics.stock_position_latest(clean_inventory(spark, data_dir))


def warehouse_capacity_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units on hand per warehouse against its capacity and stated utilisation."""
    f = _feeds(spark, data_dir)
    return analytics.warehouse_capacity_pressure(f["warehouses"], cleaning.clean_inventory(f["inventory"]))


def single_source_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought from exactly one known supplier, with that supplier and the spend."""
    t = _curated(spark, data_dir)
    return analytics.single_source_products(t["orders"], t["suppliers"], t["products"])


def category_spend_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value, freight and order count per product category and quarter."""
    t = _curated(spark, data_dir)
    return analytics.category_spend_quarterly(t["orders"], t["products"])


def supplier_lead_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier's quoted lead time against the whole days its deliveries actually take."""
    t = _curated(spark, data_dir)
    return analytics.supplier_lead_time_drift(t["orders"], t["suppliers"])


def carrier_supplier_delay_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share and mean lateness for every carrier and supplier pair."""
    return analytics.carrier_supplier_delay_matrix(_curated(spark, data_dir)["orders"])


def spend_by_risk_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly order value per supplier risk level and its share of the month."""
    t = _curated(spark, data_dir)
    return analytics.spend_by_risk_monthly(t["orders"], t["suppliers"])


def status_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose status contradicts their delivery date."""
    return analytics.status_consistency_check(_curated(spark, data_dir)["orders"])


def supplier_otif_rolling_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and month, the on-time rate over that month and the two before it."""
    return analytics.supplier_otif_rolling_3m(_curated(spark, data_dir)["supplier_kpis"])


def fill_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of non-cancelled orders whose product's available stock covers them."""
    t = _curated(spark, data_dir)
    return analytics.fill_rate_by_month(t["orders"], t["inventory"])


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival month, feed rows that arrived late or without a usable order date."""
    return analytics.late_arrival_report(feed_io.read_feed(spark, data_dir, "purchase_orders"))


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six headline KPIs against their targets."""
    t = _curated(spark, data_dir)
    return analytics.kpi_scorecard(t["orders"], t["inventory"], t["suppliers"])


# Batch job, sinks and exports ---------------------------------------------

CATALOG_DATABASE = "procurelake"
# Load timestamp stamped on the star-schema tables by the registered job, fixed
# so that reruns give identical tables.
STAR_LOAD_TIME = dt.datetime(2024, 12, 31, 23, 0, 0)

# The ad hoc report run by ``run_sql_report``: spend and lateness per supplier
# region and tier over the curated tables, passed in as named DataFrames.
REGION_TIER_REPORT = """
SELECT s.region, s.tier, count(*) AS n_orders,
       CAST(round(sum(o.order_value), 2) AS DOUBLE) AS total_order_value,
       round(avg(o.delay_days), 2) AS avg_delay_days
FROM {orders} o JOIN {suppliers} s ON o.supplier_id = s.supplier_id
GROUP BY s.region, s.tier
"""


def _nightly_root(spark: SparkSession, data_dir: str) -> str:
    """Where the nightly job publishes its runs; the exports lie beside them."""
    return feed_io.job_dir(spark, data_dir, "nightly")


def etl_full_run(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULTS) -> DataFrame:
    """Run the nightly job: publish the eight tables, replace the catalog tables and
    the CSV exports, and return the manifest (one row per published table)."""
    root = _nightly_root(spark, data_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CATALOG_DATABASE}")
    result = pipeline.run_pipeline(
        spark, data_dir, root, csv_dir=f"{root}/csv", database=CATALOG_DATABASE, thresholds=thresholds
    )
    return pipeline.manifest(spark, result)


def etl_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, transform and validate; write nothing; report row counts."""
    counts, _ = pipeline.dry_run(spark, data_dir)
    return counts


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight tables as catalog tables (replacing earlier versions)
    and read each row count back from the catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CATALOG_DATABASE}")
    pipeline.run_pipeline(spark, data_dir, _nightly_root(spark, data_dir), database=CATALOG_DATABASE)
    catalog = {n: spark.table(f"{CATALOG_DATABASE}.{n}") for n in CURATED_ORDER}
    return sinks.row_counts(catalog, list(CURATED_ORDER))


def _export_csv(spark: SparkSession, data_dir: str) -> str:
    out = feed_io.job_dir(spark, data_dir, "csv-exports")
    tables = pipeline.write_tables(spark, _feeds(spark, data_dir), f"{out}/_tables")
    sinks.export_csv(tables, out)
    return out


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six CSV exports over the earlier ones and count the rows each
    holds when read back."""
    out = _export_csv(spark, data_dir)
    back = {n: sinks.read_csv_export(spark, out, n) for n in sinks.CSV_EXPORTS}
    return sinks.row_counts(back, list(sinks.CSV_EXPORTS))


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight tables as Parquet (orders partitioned by year) over the
    earlier ones and count the rows each folder holds when read back."""
    out = feed_io.job_dir(spark, data_dir, "parquet-exports")
    return sinks.row_counts(pipeline.write_tables(spark, _feeds(spark, data_dir), out), list(CURATED_ORDER))


def reload_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export CSV, then read the five dashboard exports back."""
    back = sinks.reload_exports(spark, _export_csv(spark, data_dir))
    return sinks.row_counts(back, list(sinks.RELOADED_EXPORTS))


def run_sql_report(spark: SparkSession, data_dir: str, sql: str = REGION_TIER_REPORT) -> DataFrame:
    """Run ad hoc SQL over the tables that the nightly job published last; it runs
    first if there are none. The SQL names them as ``{orders}``, ``{suppliers}``,
    ``{delivery_kpis}`` and so on."""
    root = _nightly_root(spark, data_dir)
    if sinks.current_run(spark, root) is None:
        pipeline.run_pipeline(spark, data_dir, root)
    return spark.sql(sql, **sinks.published_tables(spark, root))


def etl_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job again after a run that stopped part-way, and return its
    manifest. The stopped run was never published, so readers kept the tables of the
    run before it until this one switches all of them."""
    return pipeline.manifest(spark, pipeline.run_pipeline(spark, data_dir, _nightly_root(spark, data_dir)))


def conform_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven star-schema tables; returns their row and column counts and how
    many rows hold a value that its declared type can't."""
    return write_star_schema(_curated(spark, data_dir), STAR_LOAD_TIME, feed_io.job_dir(spark, data_dir, "star-schema"))


# Deliveries, purchasing and master data ---------------------------------------


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipts.clean_receipts(feed_io.read_feed(spark, data_dir, "goods_receipts"))


def order_receipt_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """What arrived of every order, and whether it is what was ordered. Receipts without an
    order or a quantity also go to a quarantine table beside the job's other files."""
    received = _receipts(spark, data_dir)
    quarantine = f"{feed_io.job_dir(spark, data_dir, 'receipt-matching')}/quarantine"
    sinks.write_parquet(receipts.incomplete_receipts(received), quarantine)
    return receipts.match_receipts(cleaning.clean_orders(feed_io.read_feed(spark, data_dir, "purchase_orders")), received)


def supplier_otif_in_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered on time and in full, per supplier and month, against the 90% target."""
    c = _curated(spark, data_dir)
    return receipts.otif_in_full(c["orders"], _receipts(spark, data_dir), c["suppliers"])


def supplier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each supplier's master record, with its range in the feed."""
    return versions.supplier_history(feed_io.read_feed(spark, data_dir, "suppliers"))


def delivery_kpis_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly delivery KPIs as first reported and after all order revisions."""
    return versions.restated_delivery_kpis(feed_io.read_feed(spark, data_dir, "purchase_orders"))


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figures for every choice of year and region."""
    c = _curated(spark, data_dir)
    return dashboard.filter_cube(c["orders"], c["suppliers"])


def product_abc_xyz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products classed by share of spend and steadiness of demand."""
    c = _curated(spark, data_dir)
    return purchasing.product_abc_xyz(c["orders"], c["products"])


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to reorder: demand over the delivery time against stock and open orders."""
    c = _curated(spark, data_dir)
    return purchasing.replenishment_plan(c["products"], c["inventory"], c["orders"])


def sourcing_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buying each product from its cheapest sound supplier would have saved."""
    c = _curated(spark, data_dir)
    return purchasing.sourcing_savings(c["orders"], c["suppliers"], c["products"])


def demand_forecast_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly forecast of ordered units for every product, October 2024 to March 2025."""
    c = _curated(spark, data_dir)
    return forecasting.demand_forecast_by_product(c["orders"], c["products"])


def double_order_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders probably placed twice under different numbers."""
    return purchasing.double_order_suspects(_curated(spark, data_dir)["orders"])


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, blanks, distinct and unreadable values of every raw column."""
    return profile.profile_feeds(_feeds(spark, data_dir))


def threshold_change_impact(
    spark: SparkSession, data_dir: str, current: Thresholds = DEFAULTS, proposed: Thresholds = profile.PROPOSED
) -> DataFrame:
    """How many flags would change under proposed thresholds."""
    c = _curated(spark, data_dir)
    return profile.threshold_change_impact(c["suppliers"], c["inventory"], c["orders"], current, proposed)


# Upserts, streams and incremental refresh -----------------------------------
# Each keeps its table and its progress in a lasting folder: a second call takes
# up only what has arrived since.


def orders_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order feed into a curated orders table that holds each order's latest version."""
    target = feed_io.job_dir(spark, data_dir, "orders-latest", "purchase_orders")
    upsert.upsert_missing_orders(spark, target, feed_io.read_feed(spark, data_dir, "purchase_orders"))
    return upsert.read_orders(spark, target)


def streaming_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed into a curated orders table holding each order's latest version."""
    work = feed_io.job_dir(spark, data_dir, "stream-orders", "purchase_orders")
    return order_streams.run_orders_upsert_stream(spark, data_dir, work)


def _streamed_order_kpis(spark: SparkSession, data_dir: str) -> str:
    work = feed_io.job_dir(spark, data_dir, "stream-kpis", "purchase_orders")
    order_streams.run_order_kpi_stream(spark, data_dir, work)
    return work


def streaming_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed into monthly delivery KPIs, counting each order by its first version
    unless it arrived too late."""
    return order_streams.delivery_kpis_from_parts(spark, _streamed_order_kpis(spark, data_dir))


def streaming_supplier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed into monthly supplier KPIs under the same counting rule as the delivery
    stream, from the same saved orders."""
    work = _streamed_order_kpis(spark, data_dir)
    return order_streams.supplier_kpis_from_parts(spark, work, _curated(spark, data_dir)["suppliers"])


def streaming_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed and raise one alert per order the first time a version is critically
    late and open."""
    work = feed_io.job_dir(spark, data_dir, "stream-alerts", "purchase_orders")
    return order_streams.run_alert_stream(spark, data_dir, work)


def streaming_stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stock feed into the latest position per product and warehouse."""
    work = feed_io.job_dir(spark, data_dir, "stream-stock", "inventory")
    return order_streams.run_stock_position_stream(spark, data_dir, work)


def incremental_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the monthly delivery KPIs up to date with the feed rows added since the last refresh."""
    state = feed_io.job_dir(spark, data_dir, "kpi-refresh", "purchase_orders")
    incremental.refresh(spark, data_dir, state)
    return incremental.read_kpis(spark, state)


# Sketches, graph and models ---------------------------------------------------


def delay_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per carrier."""
    return approximate.delay_quantiles_by_carrier(_curated(spark, data_dir)["orders"])


def approx_distinct_products_per_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows and approximate distinct products per warehouse."""
    return approximate.approx_distinct_products_per_warehouse(clean_inventory(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that take at least 1% of all ordered units."""
    return approximate.heavy_hitter_products(_curated(spark, data_dir)["orders"])


def supplier_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers grouped into clusters linked by the products they supply."""
    t = _curated(spark, data_dir)
    return clusters.supplier_product_clusters(t["orders"], t["suppliers"], t["products"])


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the late-delivery model, write the scores with the model version
    to the shared work area, and return them."""
    t = _curated(spark, data_dir)
    scores, version = forecasting.late_delivery_model(t["orders"], t["suppliers"], t["products"])
    out = new_run_dir(spark, "late-scores")
    scores.withColumn("model_version", F.lit(version)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("order_id", "p_late")


def demand_forecast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast ordered units per category for the last quarter of 2024 from the orders before it."""
    t = _curated(spark, data_dir)
    return forecasting.demand_forecast_monthly(t["orders"], t["products"])


# Planning views -------------------------------------------------------------


def supplier_scorecard_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and quarter: orders, on-time and critical shares, spend and share of the
    region's spend."""
    t = _curated(spark, data_dir)
    return planning.supplier_scorecard_quarterly(t["orders"], t["suppliers"])


def warehouse_rebalancing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocked-out product-warehouse pairs that another warehouse could supply from its surplus."""
    return planning.warehouse_rebalancing_candidates(_curated(spark, data_dir)["inventory"])


def carrier_cost_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight cost per ordered unit per carrier and quarter."""
    return planning.carrier_cost_per_unit(_curated(spark, data_dir)["orders"])


def supplier_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of unit prices per product and quarter across suppliers."""
    return planning.supplier_price_variance(_curated(spark, data_dir)["orders"])


def open_order_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders per supplier by days past their promised date."""
    return planning.open_order_ageing(_curated(spark, data_dir)["orders"])


# Equivalent SQL (DuckDB, over the raw feeds registered as views under their
# names) stating what each job returns; the tests run both and compare.
CLEAN_SUPPLIERS_SQL = cleaning.CLEAN_SUPPLIERS_SQL
CLEAN_PRODUCTS_SQL = cleaning.CLEAN_PRODUCTS_SQL
CLEAN_INVENTORY_SQL = cleaning.CLEAN_INVENTORY_SQL
CLEAN_ORDERS_SQL = cleaning.CLEAN_ORDERS_SQL
FLAG_SUPPLIER_RISK_SQL = CURATED_WITH + "SELECT supplier_id, risk_flag FROM flagged_suppliers"
ENRICH_ORDERS_SQL = CURATED_WITH + "SELECT * FROM enrich_orders"
ENRICH_INVENTORY_SQL = CURATED_WITH + "SELECT * FROM enrich_inventory"
SUPPLIER_KPIS_SQL = CURATED_WITH + "SELECT * FROM supplier_kpis"
INVENTORY_KPIS_SQL = CURATED_WITH + "SELECT * FROM inventory_kpis"
DELIVERY_KPIS_SQL = CURATED_WITH + "SELECT * FROM delivery_kpis"
CHECK_REFERENCES_SQL = CURATED_WITH + quality.CHECK_REFERENCES_SQL_TAIL
CHECK_NULLS_SQL = CURATED_WITH + quality.CHECK_NULLS_SQL_TAIL
CHECK_NEGATIVE_STOCK_SQL = quality.CHECK_NEGATIVE_STOCK_SQL
AUDIT_CONSTRAINTS_SQL = (
    CURATED_WITH + "SELECT rule, CAST(n_violations AS BIGINT) AS n_violations FROM (\n"
    + quality.AUDIT_CONSTRAINTS_SQL_TAIL + "\n)"
)
VALIDATION_ISSUE_ROWS_SQL = CURATED_WITH + quality.VALIDATION_ISSUE_ROWS_SQL_TAIL
TOP_SUPPLIERS_BY_VALUE_SQL = CURATED_WITH + reports.TOP_SUPPLIERS_BY_VALUE_SQL_TAIL
DELIVERY_TREND_SQL = CURATED_WITH + reports.DELIVERY_TREND_SQL_TAIL
WAREHOUSE_HEALTH_SQL = CURATED_WITH + reports.WAREHOUSE_HEALTH_SQL_TAIL
SUPPLIER_RISK_SUMMARY_SQL = CURATED_WITH + reports.SUPPLIER_RISK_SUMMARY_SQL_TAIL
INVENTORY_TURNOVER_SQL = CURATED_WITH + reports.INVENTORY_TURNOVER_SQL_TAIL
CRITICAL_DELAYED_ORDERS_SQL = CURATED_WITH + reports.CRITICAL_DELAYED_ORDERS_SQL_TAIL
CARRIER_SPEND_SQL = CURATED_WITH + reports.CARRIER_SPEND_SQL_TAIL
AVAILABLE_YEARS_SQL = CURATED_WITH + dashboard.AVAILABLE_YEARS_SQL_TAIL
AVAILABLE_REGIONS_SQL = CURATED_WITH + dashboard.AVAILABLE_REGIONS_SQL_TAIL
YEARLY_SUMMARY_SQL = CURATED_WITH + dashboard.YEARLY_SUMMARY_SQL_TAIL
MONTHLY_VOLUME_SQL = CURATED_WITH + dashboard.MONTHLY_VOLUME_SQL_TAIL
RISK_DISTRIBUTION_SQL = CURATED_WITH + dashboard.RISK_DISTRIBUTION_SQL_TAIL
WAREHOUSE_STOCKOUT_RANKING_SQL = CURATED_WITH + dashboard.WAREHOUSE_STOCKOUT_RANKING_SQL_TAIL
TOP_SUPPLIERS_BY_OTIF_SQL = CURATED_WITH + dashboard.TOP_SUPPLIERS_BY_OTIF_SQL_TAIL
TABLE_PREVIEW_SQL = CURATED_WITH + dashboard.TABLE_PREVIEW_SQL_TAIL
DUPLICATE_ORDER_AUDIT_SQL = analytics.DUPLICATE_ORDER_AUDIT_SQL_TAIL
REORDER_ALERTS_SQL = CURATED_WITH + analytics.REORDER_ALERTS_SQL_TAIL
STOCK_POSITION_LATEST_SQL = CURATED_WITH + analytics.STOCK_POSITION_LATEST_SQL_TAIL
WAREHOUSE_CAPACITY_PRESSURE_SQL = CURATED_WITH + analytics.WAREHOUSE_CAPACITY_PRESSURE_SQL_TAIL
SINGLE_SOURCE_PRODUCTS_SQL = CURATED_WITH + analytics.SINGLE_SOURCE_PRODUCTS_SQL_TAIL
CATEGORY_SPEND_QUARTERLY_SQL = CURATED_WITH + analytics.CATEGORY_SPEND_QUARTERLY_SQL_TAIL
SUPPLIER_LEAD_TIME_DRIFT_SQL = CURATED_WITH + analytics.SUPPLIER_LEAD_TIME_DRIFT_SQL_TAIL
CARRIER_SUPPLIER_DELAY_MATRIX_SQL = CURATED_WITH + analytics.CARRIER_SUPPLIER_DELAY_MATRIX_SQL_TAIL
SPEND_BY_RISK_MONTHLY_SQL = CURATED_WITH + analytics.SPEND_BY_RISK_MONTHLY_SQL_TAIL
STATUS_CONSISTENCY_CHECK_SQL = CURATED_WITH + analytics.STATUS_CONSISTENCY_CHECK_SQL_TAIL
SUPPLIER_OTIF_ROLLING_3M_SQL = CURATED_WITH + analytics.SUPPLIER_OTIF_ROLLING_3M_SQL_TAIL
FILL_RATE_BY_MONTH_SQL = CURATED_WITH + analytics.FILL_RATE_BY_MONTH_SQL_TAIL
LATE_ARRIVAL_REPORT_SQL = analytics.LATE_ARRIVAL_REPORT_SQL_TAIL
KPI_SCORECARD_SQL = CURATED_WITH + analytics.KPI_SCORECARD_SQL_TAIL
_COUNT_OF = {
    "suppliers": "flagged_suppliers", "products": "clean_products", "inventory": "enrich_inventory",
    "orders": "enrich_orders", "warehouses": "warehouses", "supplier_kpis": "supplier_kpis",
    "inventory_kpis": "inventory_kpis", "delivery_kpis": "delivery_kpis",
}


def _manifest_sql(names: tuple[str, ...]) -> str:
    parts = [f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {_COUNT_OF[n]}" for n in names]
    return CURATED_WITH + "\nUNION ALL ".join(parts)


ETL_FULL_RUN_SQL = _manifest_sql(CURATED_ORDER)
ETL_DRY_RUN_SQL = ETL_FULL_RUN_SQL
PUBLISH_TABLES_SQL = ETL_FULL_RUN_SQL
EXPORT_PARQUET_SQL = ETL_FULL_RUN_SQL
ETL_RESTART_AFTER_FAILURE_SQL = ETL_FULL_RUN_SQL
EXPORT_CSV_SQL = _manifest_sql(sinks.CSV_EXPORTS)
RELOAD_EXPORTS_SQL = _manifest_sql(sinks.RELOADED_EXPORTS)
ORDERS_UPSERT_LATEST_SQL = f"""WITH {cleaning.TYPED_ORDER_ROWS_CTE}
SELECT order_id, supplier_id, product_id, order_date, expected_date, actual_date, quantity, unit_price,
       freight_cost, status, carrier, received_at, ingest_seq AS last_seq
FROM typed_order_rows
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq DESC) = 1"""
STREAMING_ORDERS_UPSERT_SQL = ORDERS_UPSERT_LATEST_SQL
STREAMING_CRITICAL_ALERTS_SQL = f"""WITH {cleaning.TYPED_ORDER_ROWS_CTE}
SELECT order_id, ingest_seq AS alert_seq, supplier_id, delay_days, status FROM (
  SELECT *, CAST(CASE WHEN date_sub('day', expected_date, actual_date) < 0 THEN 0
                      ELSE date_sub('day', expected_date, actual_date) END AS INTEGER) AS delay_days
  FROM typed_order_rows
)
WHERE coalesce(delay_days > 3, false) AND status IS NOT NULL AND status NOT IN ('Cancelled', 'Delivered')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1"""
STREAMING_STOCK_POSITIONS_SQL = CURATED_WITH + analytics.STOCK_POSITION_LATEST_SQL_TAIL
_ON_TIME_FIRST_ROWS = f"""WITH {cleaning.TYPED_ORDER_ROWS_CTE},
first_rows AS (
  SELECT * FROM typed_order_rows
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
),
clean_orders AS (
  SELECT order_id, supplier_id, product_id, order_date, expected_date, actual_date, quantity, unit_price,
         freight_cost, status, carrier
  FROM first_rows
  WHERE order_date IS NOT NULL AND NOT coalesce(received_at > order_date + INTERVAL 7 DAY, false)
),
{enrichment.ENRICH_ORDERS_CTE}"""
STREAMING_DELIVERY_KPIS_SQL = f"{_ON_TIME_FIRST_ROWS},\n{kpis.DELIVERY_KPIS_CTE}\nSELECT * FROM delivery_kpis"
STREAMING_SUPPLIER_KPIS_SQL = (
    f"{_ON_TIME_FIRST_ROWS},\n{cleaning.CLEAN_SUPPLIERS_CTE},\n{enrichment.FLAGGED_SUPPLIERS_CTE},\n"
    f"{kpis.SUPPLIER_KPIS_CTE}\nSELECT * FROM supplier_kpis"
)
INCREMENTAL_KPI_REFRESH_SQL = DELIVERY_KPIS_SQL
HEAVY_HITTER_PRODUCTS_SQL = CURATED_WITH + """SELECT product_id, CAST(units AS BIGINT) AS units_est,
       units / (SELECT sum(quantity) FROM enrich_orders WHERE product_id IS NOT NULL) AS share_est
FROM (SELECT product_id, sum(quantity) AS units FROM enrich_orders
      WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY product_id)
WHERE units / (SELECT sum(quantity) FROM enrich_orders WHERE product_id IS NOT NULL) >= 0.01"""
SUPPLIER_PRODUCT_CLUSTERS_SQL = "WITH RECURSIVE " + CURATED_WITH[len("WITH "):] + clusters.SUPPLIER_PRODUCT_CLUSTERS_SQL_TAIL
SUPPLIER_SCORECARD_QUARTERLY_SQL = CURATED_WITH + planning.SUPPLIER_SCORECARD_QUARTERLY_SQL_TAIL
WAREHOUSE_REBALANCING_CANDIDATES_SQL = CURATED_WITH + planning.WAREHOUSE_REBALANCING_CANDIDATES_SQL_TAIL
CARRIER_COST_PER_UNIT_SQL = CURATED_WITH + planning.CARRIER_COST_PER_UNIT_SQL_TAIL
OPEN_ORDER_AGEING_SQL = CURATED_WITH + planning.OPEN_ORDER_AGEING_SQL_TAIL
SUPPLIER_PRICE_VARIANCE_SQL = CURATED_WITH + planning.SUPPLIER_PRICE_VARIANCE_SQL_TAIL
ORDER_RECEIPT_MATCHING_SQL = CURATED_WITH + receipts.MATCH_RECEIPTS_SQL_TAIL
SUPPLIER_OTIF_IN_FULL_SQL = CURATED_WITH + receipts.OTIF_IN_FULL_SQL_TAIL
SUPPLIER_HISTORY_SQL = CURATED_WITH + versions.SUPPLIER_HISTORY_SQL_TAIL
DELIVERY_KPIS_RESTATED_SQL = CURATED_WITH + versions.RESTATED_DELIVERY_KPIS_SQL_TAIL
DASHBOARD_FILTER_CUBE_SQL = CURATED_WITH + dashboard.FILTER_CUBE_SQL_TAIL
PRODUCT_ABC_XYZ_SQL = CURATED_WITH + purchasing.PRODUCT_ABC_XYZ_SQL_TAIL
REPLENISHMENT_PLAN_SQL = CURATED_WITH + purchasing.REPLENISHMENT_PLAN_SQL_TAIL
SOURCING_SAVINGS_SQL = CURATED_WITH + purchasing.SOURCING_SAVINGS_SQL_TAIL
DOUBLE_ORDER_SUSPECTS_SQL = CURATED_WITH + purchasing.DOUBLE_ORDER_SUSPECTS_SQL_TAIL
THRESHOLD_CHANGE_IMPACT_SQL = CURATED_WITH + profile.THRESHOLD_CHANGE_IMPACT_SQL_TAIL
EXTRACT_SOURCES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS source, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {name})) AS INTEGER) AS n_columns FROM {name}"
    for name in feed_io.SOURCE_NAMES
)

EQUIVALENT_SQL: dict[str, str] = {
    name[: -len("_SQL")].lower(): value
    for name, value in list(globals().items())
    if name.endswith("_SQL") and isinstance(value, str)
}

"""The nightly batch job: extract, clean, enrich, validate, aggregate, publish.

The run is planned in two stages so no lineage is computed twice:

1. the five base tables (suppliers, products, inventory, orders, warehouses)
   are cleaned, enriched and written into the run's own folder;
2. the three KPI tables and the validation checks read those written files
   back, which cuts the lineage, and the KPI tables are written next to them.

Only then is the run published by switching the pointer file, so readers see
the complete previous set of tables or the complete new one. A stopped run is
simply run again: every step is an overwrite of the run's own folder.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from procurelake.operators import kpis, quality
from procurelake.operators.cleaning import clean_inventory, clean_orders, clean_products, clean_suppliers
from procurelake.operators.enrichment import DEFAULTS, Thresholds, enrich_inventory, enrich_orders, flag_suppliers
from procurelake.plans.curation import CURATED_ORDER, curate
from procurelake.sources import sinks
from procurelake.sources.feeds import load_feeds
from procurelake.sources.schemas import CURATED_SCHEMAS

log = logging.getLogger(__name__)

BASE_TABLES = ("suppliers", "products", "inventory", "orders", "warehouses")
KPI_TABLES = ("supplier_kpis", "inventory_kpis", "delivery_kpis")


class RunStopped(RuntimeError):
    """Raised by a progress callback to stop a run part-way."""


@dataclass
class RunResult:
    run_id: str | None
    counts: dict[str, int]
    issues: list[str]
    seconds: float
    written: list[str] = field(default_factory=list)


def base_tables(feeds: dict[str, DataFrame], thresholds: Thresholds = DEFAULTS) -> dict[str, DataFrame]:
    suppliers = flag_suppliers(clean_suppliers(feeds["suppliers"]), thresholds)
    products = clean_products(feeds["products"])
    return {
        "suppliers": suppliers,
        "products": products,
        "inventory": enrich_inventory(clean_inventory(feeds["inventory"]), products, thresholds),
        "orders": enrich_orders(clean_orders(feeds["purchase_orders"]), thresholds),
        "warehouses": feeds["warehouses"],
    }


def kpi_tables(base: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "supplier_kpis": kpis.supplier_kpis(base["orders"], base["suppliers"]),
        "inventory_kpis": kpis.inventory_kpis(base["inventory"]),
        "delivery_kpis": kpis.delivery_kpis(base["orders"]),
    }


def issues_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Validation over curated tables, which hold the cleaned rows and keys."""
    return quality.validation_issues(tables["orders"], tables["suppliers"], tables["products"], tables["inventory"])


def write_tables(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    folder: str,
    on_table_written: Callable[[str], None] | None = None,
    thresholds: Thresholds = DEFAULTS,
) -> dict[str, DataFrame]:
    """Write the eight curated tables under ``folder`` in two stages and return
    them as read back: the base tables first, then the KPI tables built from
    the written base tables, so the cleaning lineage runs once per table."""

    def write(name: str, df: DataFrame) -> None:
        sinks.write_parquet(df, f"{folder}/{name}", sinks.PARTITION_COLUMNS.get(name), sinks.SORT_COLUMNS.get(name))
        log.info("wrote %s", name)
        if on_table_written:
            on_table_written(name)

    def stored(name: str) -> DataFrame:
        rows = spark.read.schema(CURATED_SCHEMAS[name]).parquet(f"{folder}/{name}")
        return sinks.in_declared_order(rows, name)

    for name, df in base_tables(feeds, thresholds).items():
        write(name, df)
    tables = {n: stored(n) for n in BASE_TABLES}
    for name, df in kpi_tables(tables).items():
        write(name, df)
    tables.update({n: stored(n) for n in KPI_TABLES})
    return {n: tables[n] for n in CURATED_ORDER}


def run_pipeline(
    spark: SparkSession,
    data_dir: str,
    root: str,
    csv_dir: str | None = None,
    database: str | None = None,
    on_table_written: Callable[[str], None] | None = None,
    thresholds: Thresholds = DEFAULTS,
) -> RunResult:
    """Run the whole job and publish its eight tables under ``root``.

    ``csv_dir`` adds the CSV exports for BI tools; ``database`` re-points the
    catalog tables of that database at the new run. Validation issues are
    logged as warnings and returned; they never stop the run.
    """
    started = time.time()
    run_id = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    run_dir = f"{root}/runs/{run_id}"
    written: list[str] = []

    def progress(name: str) -> None:
        written.append(name)
        if on_table_written:
            on_table_written(name)

    stored = write_tables(spark, load_feeds(spark, data_dir), run_dir, progress, thresholds)

    messages = quality.log_issues(issues_of(stored))
    counts = {n: stored[n].count() for n in CURATED_ORDER}
    sinks.write_text(spark, f"{run_dir}/_manifest.json", _json(counts))
    sinks.switch_pointer(spark, root, run_id)
    if database:
        sinks.register_catalog(spark, root, list(CURATED_ORDER), database)
    if csv_dir:
        sinks.export_csv(stored, csv_dir)
    seconds = time.time() - started
    for n in CURATED_ORDER:
        log.info("published %s: %d rows", n, counts[n])
    log.info("run %s finished in %.1f s", run_id, seconds)
    return RunResult(run_id, counts, messages, seconds, written)


def dry_run(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Extract and transform with validation; write nothing. Returns the row
    counts the load would publish (lazy) and the logged issue messages."""
    tables = curate(load_feeds(spark, data_dir))
    messages = quality.log_issues(issues_of(tables))
    return sinks.row_counts(tables, list(CURATED_ORDER)), messages


def stop_after(n_tables: int) -> Callable[[str], None]:
    """A progress callback that stops a run after ``n_tables`` tables."""
    seen: list[str] = []

    def hook(name: str) -> None:
        seen.append(name)
        if len(seen) >= n_tables:
            raise RunStopped(f"stopped after writing {', '.join(seen)}")

    return hook


def manifest(spark: SparkSession, result: RunResult) -> DataFrame:
    return sinks.manifest_frame(spark, {n: result.counts[n] for n in CURATED_ORDER})


def _json(counts: dict[str, int]) -> str:
    return json.dumps(counts, sort_keys=True)

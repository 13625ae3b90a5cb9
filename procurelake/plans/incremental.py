"""Incremental refresh of the delivery KPI table by ingest high-water mark.

Each run takes the feed rows with ``ingest_seq`` above the mark recorded by the
last committed run, applies the keep-first rule of the order stream to them (as
batch ``run``; every dated first row counts, with no lateness cut-off), and rewrites only the KPI partitions of the
months those rows touch, from the additive components of all committed runs
plus this one. The run then commits by writing ``commits/run-<n>.json`` with
its new mark. A run that stops before committing is redone with the same run
number: every output it writes is overwritten by the redo, and the rewritten
months are a function of the components, not of their previous values.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.operators.cleaning import keep_first_of_many, typed_order_rows
from procurelake.operators.enrichment import enrich_orders
from procurelake.sources.feeds import read_feed
from procurelake.sources.schemas import CURATED_SCHEMAS
from procurelake.sources.sinks import path_exists, read_text, write_text
from procurelake.streaming.order_streams import DELIVERY_PARTS, delivery_kpis_from, delivery_parts


def new_orders(spark: SparkSession, state: str, rows: DataFrame, run: int) -> DataFrame:
    """Enriched first versions of the orders that no earlier run has seen.

    The ids a run sees first are stored under ``seen/batch=<run>``; a redo of
    the run overwrites its own folder and compares only with earlier runs.
    """
    firsts = keep_first_of_many(typed_order_rows(rows), "order_id")
    seen = f"{state}/seen"
    if path_exists(spark, seen):
        earlier = spark.read.schema("order_id string, batch bigint").parquet(seen).where(F.col("batch") < run)
        firsts = firsts.join(earlier.select("order_id"), "order_id", "left_anti")
    firsts.select("order_id").write.mode("overwrite").parquet(f"{seen}/batch={run}")
    dated = firsts.where(F.col("order_date").isNotNull())
    return enrich_orders(dated.drop("received_at", "ingest_seq"))


def last_commit(spark: SparkSession, state: str) -> tuple[int, int | None]:
    """(last committed run number, its high-water mark); (0, None) if none."""
    path = f"{state}/commits"
    if not path_exists(spark, path):
        return 0, None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [
        int(st.getPath().getName()[len("run-"):-len(".json")])
        for st in fs.listStatus(hpath)
        if st.getPath().getName().startswith("run-") and st.getPath().getName().endswith(".json")
    ]
    if not runs:
        return 0, None
    last = max(runs)
    record = json.loads(read_text(spark, f"{path}/run-{last}.json") or "{}")
    return last, record.get("high_water_mark")


def refresh(
    spark: SparkSession, data_dir: str, state: str, upto_seq: int | None = None, commit: bool = True
) -> dict:
    """Process the feed rows not seen before (optionally only up to a
    feed position, the same measure that the high-water mark uses) and update the KPI table ``<state>/delivery_kpis``.

    With ``commit`` off the run does all its work but records no mark, as a
    run stopped just before its commit would; the next run redoes it."""
    run, mark = last_commit(spark, state)
    run += 1
    feed = read_feed(spark, data_dir, "purchase_orders")
    rows = feed if mark is None else feed.where(F.col("ingest_seq") > mark)
    if upto_seq is not None:
        rows = rows.where(F.col("ingest_seq") <= upto_seq)
    new_mark = rows.agg(F.max("ingest_seq")).first()[0]
    if new_mark is None:
        return {"run": run - 1, "high_water_mark": mark, "months": 0}
    orders = new_orders(spark, state, rows, run)
    delivery_parts(orders).write.mode("overwrite").parquet(f"{state}/delivery_parts/batch={run}")

    parts = spark.read.schema(f"{DELIVERY_PARTS}, batch bigint").parquet(f"{state}/delivery_parts").where(
        F.col("batch") <= run
    )
    touched = parts.where(F.col("batch") == run).select("order_year", "order_month").distinct()
    affected = parts.join(touched, ["order_year", "order_month"], "left_semi")
    (
        delivery_kpis_from(affected)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_year", "order_month")
        .parquet(f"{state}/delivery_kpis")
    )
    n_months = touched.count()
    if not commit:
        return {"run": run, "high_water_mark": mark, "months": n_months}
    write_text(spark, f"{state}/commits/run-{run}.json", json.dumps({"high_water_mark": new_mark, "run": run}))
    return {"run": run, "high_water_mark": new_mark, "months": n_months}


KPI_COLUMNS = [
    "order_year", "order_month", "total_orders", "delivered", "delayed", "cancelled", "avg_delay_days",
    "total_order_value", "delivery_rate", "cancellation_rate",
]


def read_kpis(spark: SparkSession, state: str) -> DataFrame:
    """The table as of the last refresh; without rows if no refresh has found any."""
    if not path_exists(spark, f"{state}/delivery_kpis"):
        return spark.createDataFrame([], CURATED_SCHEMAS["delivery_kpis"])
    return spark.read.schema(CURATED_SCHEMAS["delivery_kpis"]).parquet(f"{state}/delivery_kpis").select(
        F.col("order_year").cast("int"), F.col("order_month").cast("int"), *KPI_COLUMNS[2:]
    )

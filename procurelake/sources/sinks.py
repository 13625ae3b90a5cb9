"""Sinks: run-versioned Parquet publication with an atomic switch, catalog
tables over the published files, CSV exports and their read-back.

A publication writes every table of a run into its own new folder
``<root>/runs/<run_id>/<table>`` and only then replaces the one-line pointer
file ``<root>/CURRENT``. Readers resolve the pointer, so they see either the
whole previous set of tables or the whole new one; a run stopped half-way
leaves an unreferenced folder and the previous set untouched.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from procurelake.sources.schemas import CURATED_SCHEMAS

log = logging.getLogger(__name__)

PARTITION_COLUMNS = {"orders": ["order_year"]}
# Sort order within each written file, so Parquet min/max statistics let
# readers skip row groups when filtering by month, supplier, warehouse or product.
SORT_COLUMNS = {
    "orders": ["order_year", "order_month", "supplier_id"],
    "inventory": ["warehouse_id", "product_id"],
    "supplier_kpis": ["supplier_id", "order_year", "order_month"],
}
CSV_EXPORTS = ("supplier_kpis", "inventory_kpis", "delivery_kpis", "suppliers", "products", "orders")
RELOADED_EXPORTS = ("delivery_kpis", "suppliers", "inventory_kpis", "supplier_kpis", "orders")

# CSV dialect: header line, double-quote quoting with doubled quotes inside
# values, white space kept, nulls as empty unquoted fields.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading back: an unquoted empty field is null and a quoted empty field ("")
# is empty text. Spark maps a field equal to ``nullValue`` to null, and the
# parser hands an unquoted empty field over as ``nullValue``; a control
# character that never occurs in the data keeps "" apart from null.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001", "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}


#: Files with line breaks in their fields are read by one task each.
CSV_ROWS_PER_FILE = 1_000_000


def in_declared_order(df: DataFrame, name: str) -> DataFrame:
    """A curated table with its columns as declared (partition columns are read
    last); any other table as it is."""
    return df.select(StructType.fromDDL(CURATED_SCHEMAS[name]).names) if name in CURATED_SCHEMAS else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster's file system."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def switch_pointer(spark: SparkSession, root: str, run_id: str) -> None:
    """Point ``<root>/CURRENT`` at ``run_id``: write a new file, then rename it
    over the old one (a single atomic rename on HDFS-like file systems)."""
    fs, _ = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root}/_CURRENT.{uuid.uuid4().hex}")
    dst = jvm.org.apache.hadoop.fs.Path(f"{root}/CURRENT")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(run_id.encode("utf-8")))
    finally:
        out.close()
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(tmp, dst, options)


def current_run(spark: SparkSession, root: str) -> str | None:
    text = read_text(spark, f"{root}/CURRENT")
    return text.strip() if text else None


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None
) -> None:
    """Overwrite ``path`` with ``df`` as Parquet (microsecond timestamps);
    null partition values land in Spark's default null partition. ``sort_by``
    orders rows within each task's files (no shuffle)."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    w = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_published(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """One table of the current (or given) run, with its declared schema."""
    run_id = run_id or current_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"nothing published under {root}")
    stored = spark.read.schema(CURATED_SCHEMAS[name]).parquet(f"{root}/runs/{run_id}/{name}")
    return in_declared_order(stored, name)


def published_tables(spark: SparkSession, root: str, names: tuple[str, ...] = tuple(CURATED_SCHEMAS)) -> dict[str, DataFrame]:
    """All curated tables of the current run under ``root``. Reports run on
    these in production: the orders table is partitioned by year, so a year
    filter reads only that year's files."""
    run_id = current_run(spark, root)
    return {n: read_published(spark, root, n, run_id) for n in names}


def register_catalog(spark: SparkSession, root: str, names: list[str], database: str | None = None) -> None:
    """Replace each catalog table with an external table over the current run."""
    run_id = current_run(spark, root)
    for name in names:
        qualified = f"{database}.{name}" if database else name
        parts = PARTITION_COLUMNS.get(name)
        partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(
            f"CREATE TABLE {qualified} ({CURATED_SCHEMAS[name]}) USING parquet{partitioned} "
            f"LOCATION '{root}/runs/{run_id}/{name}'"
        )
        if parts:
            spark.catalog.recoverPartitions(qualified)


def export_csv(tables: dict[str, DataFrame], out_dir: str, names: tuple[str, ...] = CSV_EXPORTS) -> dict[str, str]:
    """One CSV folder per table with a header, overwriting earlier exports."""
    paths = {}
    for name in names:
        path = f"{out_dir}/{name}"
        # Columns in their declared order: a CSV file is read back by position.
        in_declared_order(tables[name], name).write.mode("overwrite").options(
            **CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE
        ).csv(path)
        paths[name] = path
    return paths


def read_csv_export(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one CSV export back with the table's schema; a missing export is an
    empty table with that schema."""
    path = f"{out_dir}/{name}"
    schema = CURATED_SCHEMAS[name]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def reload_exports(spark: SparkSession, out_dir: str, names: tuple[str, ...] = RELOADED_EXPORTS) -> dict[str, DataFrame]:
    return {name: read_csv_export(spark, out_dir, name) for name in names}


def row_counts(tables: dict[str, DataFrame], names: tuple[str, ...] | list[str]) -> DataFrame:
    """(table_name, row_count) per table, one aggregate per table, unioned."""
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def manifest_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """(table_name, row_count) rows from counts already known, built from
    literals so nothing round-trips through Python workers."""
    rows = [
        F.struct(F.lit(name).alias("table_name"), F.lit(n).cast("bigint").alias("row_count"))
        for name, n in counts.items()
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))

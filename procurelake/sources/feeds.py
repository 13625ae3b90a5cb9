"""Readers for the raw feeds.

A feed is stored as ``<root>/<name>.parquet`` (a file or a folder of part files)
or, for CSV deliveries, ``<root>/<name>.csv``. Reads are lazy: nothing is scanned
until an action runs, and Catalyst pushes column pruning and filters into the
scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelake.functions import parse_date, parse_decimal_text, parse_timestamp, to_money
from procurelake.session import checkpoint_root
from procurelake.sources.schemas import RAW_SCHEMAS, SOURCE_NAMES


class UnknownSourceError(KeyError):
    """Raised for a source name that is not one of the five feeds."""


class MissingSourceError(FileNotFoundError):
    """Raised when a feed's files are absent."""


def _check_name(name: str) -> None:
    if name not in RAW_SCHEMAS:
        raise UnknownSourceError(f"unknown source {name!r}; expected one of {', '.join(SOURCE_NAMES)}")


def feed_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _status(spark: SparkSession, path: str):
    """(exists, is_file) through the cluster's file system, never the driver's
    local disk."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False, False
    return True, bool(fs.getFileStatus(hpath).isFile())


def _exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path)[0]


def is_single_file(spark: SparkSession, path: str) -> bool:
    return _status(spark, path)[1]


def job_dir(spark: SparkSession, root: str, purpose: str, feed: str | None = None) -> str:
    """The lasting work folder of a job for the feeds in ``root``: every call gets the
    same one, so that it resumes or overwrites what the last one left.

    A job that remembers what it has read names its ``feed``. A feed in a single file
    is a whole snapshot; when another file takes its place, the job starts anew."""
    source = root.rstrip("/")
    if feed and is_single_file(spark, path := feed_path(root, feed)):
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
        source += f" {status.getModificationTime()} {status.getLen()}"
    return f"{checkpoint_root(spark)}/{purpose}/feeds-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def read_feed(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read one raw feed with its declared schema (columns bound by name).

    CSV feeds are read with a header, RFC 4180 quoting and white space kept,
    and bound to the schema by header name (see ``bind_by_name``).
    """
    _check_name(name)
    path = feed_path(root, name, fmt)
    if not _exists(spark, path):
        raise MissingSourceError(f"source {name!r} not found at {path}")
    if fmt == "csv":
        opts = {
            "header": "true",
            "escape": '"',
            "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }
        opts.update(options)
        return bind_by_name(spark.read.options(**opts).csv(path), RAW_SCHEMAS[name], name)
    return spark.read.schema(RAW_SCHEMAS[name]).options(**options).format(fmt).load(path)


def bind_by_name(text_columns: DataFrame, ddl: str, name: str) -> DataFrame:
    """Columns of a text feed (every column a string, named by the header)
    bound to the declared schema by name, in any header order. A value that
    does not parse as its declared type becomes null; integers also accept
    decimal text such as ``12.0``. A declared column missing from the header is
    an error naming it."""
    declared = T.StructType.fromDDL(ddl)
    present = set(text_columns.columns)
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise MissingSourceError(f"source {name!r} lacks columns {', '.join(missing)}")
    cols = []
    for field in declared.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.IntegerType, T.LongType)):
            c = c.try_cast("decimal(38,6)")
        cols.append(c.try_cast(field.dataType).alias(field.name))
    return text_columns.select(*cols)


def load_feeds(spark: SparkSession, root: str, names: tuple[str, ...] = SOURCE_NAMES) -> dict[str, DataFrame]:
    """All named feeds as lazy DataFrames."""
    return {name: read_feed(spark, root, name) for name in names}


def read_source_typed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One feed with lenient typing: dates parsed, money to decimal, bad values
    null, text untouched, every stored row kept."""
    df = read_feed(spark, root, name)
    if name == "purchase_orders":
        return df.withColumns(
            {
                "order_date": parse_timestamp("order_date"),
                "expected_date": parse_timestamp("expected_date"),
                "actual_date": parse_timestamp("actual_date"),
                "unit_price": to_money("unit_price"),
                "freight_cost": to_money("freight_cost"),
                "received_at": F.col("received_at").cast("timestamp"),
            }
        )
    if name == "inventory":
        return df.withColumn("last_updated", parse_timestamp("last_updated"))
    if name == "products":
        return df.withColumn("unit_cost", parse_decimal_text("unit_cost").try_cast("decimal(10,2)"))
    if name == "suppliers":
        return df.withColumn("contract_start", parse_date("contract_start"))
    return df


def extract_sources(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns per feed, computed in one distributed pass per feed.

    A missing feed raises ``MissingSourceError`` naming it.
    """
    parts = []
    for name in SOURCE_NAMES:
        df = read_feed(spark, root, name)
        # Columns as stored: the file's own schema (read from the footer).
        stored = spark.read.parquet(feed_path(root, name)).columns
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("source"),
                "n_rows",
                F.lit(len(stored)).cast("int").alias("n_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

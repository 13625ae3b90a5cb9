"""Sketch-based summaries for very large stock and order tables.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts its HyperLogLog++ sketch (``approx_count_distinct``); both
aggregate partially on every map task and merge small sketches after the
shuffle, so a hot carrier or warehouse costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: percentile_approx's relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
HEAVY_HITTER_SHARE = 0.01


def delay_quantiles_by_carrier(orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per carrier."""
    q = F.percentile_approx("delay_days", list(QUANTILES), QUANTILE_ACCURACY)
    return (
        orders.where(F.col("carrier").isNotNull() & F.col("delay_days").isNotNull())
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "carrier",
            "n",
            F.col("_q")[0].cast("int").alias("p50_delay"),
            F.col("_q")[1].cast("int").alias("p90_delay"),
            F.col("_q")[2].cast("int").alias("p99_delay"),
        )
    )


def approx_distinct_products_per_warehouse(inventory: DataFrame) -> DataFrame:
    """Stock rows and approximate distinct products per warehouse."""
    return (
        inventory.where(F.col("warehouse_id").isNotNull())
        .groupBy("warehouse_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("product_id", DISTINCT_RSD).alias("approx_skus"),
        )
    )


def heavy_hitter_products(orders: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products whose ordered units are at least ``min_share`` of all units.

    One pass over the orders: units are summed per product with map-side
    combining, and the grand total is the sum of those per-product sums (a
    scalar subquery over the same aggregate, whose shuffle Spark reuses). The
    per-product sums are exact, so the reported shares carry no sketch error.
    """
    per_product = (
        orders.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_est"))
    )
    total = per_product.agg(F.sum("units_est")).scalar()
    return (
        per_product.withColumn("share_est", F.try_divide("units_est", total))
        .where(F.col("share_est") >= min_share)
        .select("product_id", F.col("units_est").cast("bigint"), "share_est")
    )

"""Supplier clusters: suppliers linked through the products they supply.

Connected components of the bipartite supplier-product graph by min-label
propagation with pointer jumping. Each round moves the smallest supplier id
seen so far from suppliers to their products and back, with two grouped
minimums over the distinct (supplier, product) edges, then lets every supplier
adopt its label's label; rounds repeat until no label changes.
No round pairs suppliers with each other, so a product supplied by many
suppliers costs one grouped minimum, never a quadratic fan-out. Labels are
checkpointed every round, which keeps the plan (and a retry after a lost
executor) short however many rounds the graph needs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.session import checkpoint_root

log = logging.getLogger(__name__)


def supplier_product_edges(orders: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (supplier_id, product_id) pairs of orders whose supplier and
    product both match a cleaned dimension row (null ids never match)."""
    sup = suppliers.select("supplier_id").where(F.col("supplier_id").isNotNull())
    prod = products.select("product_id").where(F.col("product_id").isNotNull())
    return (
        orders.select("supplier_id", "product_id")
        .join(sup, "supplier_id", "left_semi")
        .join(prod, "product_id", "left_semi")
        .distinct()
    )


def connected_labels(edges: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """(supplier_id, label) where label is the smallest supplier id connected
    to the supplier through shared products, iterated to a fixed point.

    ``edges`` is read every round, so pass a checkpointed (or written) table."""
    checkpoint_root(edges.sparkSession)
    labels = edges.select("supplier_id").distinct().withColumn("label", F.col("supplier_id")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        product_label = edges.join(labels, "supplier_id").groupBy("product_id").agg(F.min("label").alias("label"))
        propagated = (
            edges.join(product_label, "product_id")
            .groupBy("supplier_id")
            .agg(F.min("label").alias("label"))
        )
        # Pointer jumping: a supplier may also take its label's own label, which
        # lies in the same cluster; long chains then settle in a logarithmic
        # number of rounds.
        hop = propagated.select(F.col("supplier_id").alias("label"), F.col("label").alias("_hop"))
        new_labels = propagated.join(hop, "label", "left").select(
            "supplier_id", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")
        )
        new_labels = new_labels.checkpoint() if rounds % checkpoint_every == 0 else new_labels
        changed = (
            new_labels.alias("n")
            .join(labels.alias("o"), "supplier_id")
            .where(F.col("n.label") != F.col("o.label"))
            .count()
        )
        labels = new_labels
        if changed == 0:
            log.info("supplier clusters converged after %d rounds", rounds)
            return labels


def supplier_product_clusters(orders: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Per supplier with at least one known order: its cluster (smallest
    supplier id in the cluster), the cluster's size and the supplier's number
    of distinct products."""
    checkpoint_root(orders.sparkSession)
    edges = supplier_product_edges(orders, suppliers, products).checkpoint()
    labels = connected_labels(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    n_products = edges.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n_products"))
    return (
        labels.join(sizes, "label")
        .join(n_products, "supplier_id")
        .select("supplier_id", F.col("label").alias("cluster_id"), "cluster_size", "n_products")
    )


# Equivalent SQL: reachability between suppliers by recursion over shared
# products, then the smallest reachable id. Fine for checking small tables;
# the Spark job above never builds supplier pairs.
SUPPLIER_PRODUCT_CLUSTERS_SQL_TAIL = """, edges AS (
  SELECT DISTINCT supplier_id, product_id FROM enrich_orders
  WHERE supplier_id IN (SELECT supplier_id FROM flagged_suppliers)
    AND product_id IN (SELECT product_id FROM clean_products)
), links AS (
  SELECT DISTINCT a.supplier_id AS s1, b.supplier_id AS s2
  FROM edges a JOIN edges b ON a.product_id = b.product_id
), reach AS (
  SELECT s1, s2 FROM links
  UNION
  SELECT r.s1, l.s2 FROM reach r JOIN links l ON r.s2 = l.s1
), label AS (
  SELECT s1 AS supplier_id, min(s2) AS cluster_id FROM reach GROUP BY s1
)
SELECT l.supplier_id, l.cluster_id,
       CAST(count(*) OVER (PARTITION BY l.cluster_id) AS BIGINT) AS cluster_size,
       CAST((SELECT count(*) FROM edges e WHERE e.supplier_id = l.supplier_id) AS BIGINT) AS n_products
FROM label l"""

"""Sketches, clusters and models checked against brute force or held-out data."""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from procurelake import jobs
from procurelake.operators.clusters import supplier_product_edges
from procurelake.operators.forecasting import monthly_category_units


def test_delay_quantiles_within_rank_error(spark, odd):
    orders = jobs.enrich_orders(spark, odd).where(F.col("carrier").isNotNull() & F.col("delay_days").isNotNull())
    values = defaultdict(list)
    for r in orders.select("carrier", "delay_days").collect():
        values[r.carrier].append(r.delay_days)
    got = jobs.delay_quantiles_by_carrier(spark, odd).collect()
    assert {r.carrier for r in got} == set(values)
    for r in got:
        vals = values[r.carrier]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50_delay), (0.9, r.p90_delay), (0.99, r.p99_delay)):
            assert v in vals
            below = sum(x < v for x in vals) / len(vals)
            at_or_below = sum(x <= v for x in vals) / len(vals)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_distinct_products_within_five_percent(spark, odd):
    inv = jobs.clean_inventory(spark, odd).where(F.col("warehouse_id").isNotNull())
    exact = {r.warehouse_id: (r.n, r.k) for r in inv.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("k")).collect()}
    for r in jobs.approx_distinct_products_per_warehouse(spark, odd).collect():
        n, k = exact[r.warehouse_id]
        assert r.n_rows == n
        assert abs(r.approx_skus - k) <= 0.05 * k


def test_heavy_hitters_cover_every_large_product(spark, odd):
    orders = jobs.enrich_orders(spark, odd).where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    units = {r.product_id: r.u for r in orders.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = {r.product_id: r for r in jobs.heavy_hitter_products(spark, odd).collect()}
    for pid, u in units.items():
        if u >= 0.01 * total:
            assert pid in got
        if u < 0.005 * total:
            assert pid not in got
    for pid, r in got.items():
        assert abs(r.units_est - units[pid]) <= 0.005 * total
        assert abs(r.share_est - r.units_est / total) < 1e-12


def test_supplier_clusters_match_union_find(spark, odd):
    t = jobs._curated(spark, odd)
    edges = supplier_product_edges(t["orders"], t["suppliers"], t["products"]).collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_product = defaultdict(list)
    for e in edges:
        by_product[e.product_id].append(e.supplier_id)
        find(e.supplier_id)
    for sups in by_product.values():
        for s in sups[1:]:
            a, b = find(sups[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for s in parent:
        members[find(s)].add(s)
    got = {r.supplier_id: r for r in jobs.supplier_product_clusters(spark, odd).collect()}
    assert set(got) == set(parent)
    for s, r in got.items():
        group = members[find(s)]
        assert r.cluster_id == min(group) and r.cluster_size == len(group)
        assert r.n_products == sum(1 for e in edges if e.supplier_id == s)


def test_late_delivery_model_scores_held_out_orders(spark, sf001):
    orders = jobs.enrich_orders(spark, sf001)
    held_out = orders.where(F.col("delay_days").isNotNull() & (F.col("order_date") >= "2024-07-01")).select(
        "order_id", (F.col("delay_days") > 0).cast("double").alias("label"))
    scores = jobs.late_delivery_model(spark, sf001)
    assert scores.count() == held_out.count() == scores.join(held_out, "order_id").count()
    assert scores.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label").evaluate(
        scores.join(held_out, "order_id"))
    assert auc >= 0.60


def test_demand_forecast_beats_bound(spark, odd):
    orders = jobs.enrich_orders(spark, odd)
    products = jobs.clean_products(spark, odd)
    actual = {(r.category, r.order_year, r.order_month): r.units
              for r in monthly_category_units(orders, products).collect()}
    fc = jobs.demand_forecast_monthly(spark, odd).collect()
    assert fc and all(r.forecast_units >= 0 for r in fc)
    assert {(r.order_year, r.order_month) for r in fc} == {(2024, 10), (2024, 11), (2024, 12)}
    err = sum(abs(r.forecast_units - actual.get((r.category, 2024, r.order_month), 0.0)) for r in fc)
    base = sum(abs(actual.get((r.category, 2023, r.order_month), 0.0)
                   - actual.get((r.category, 2024, r.order_month), 0.0)) for r in fc)
    total = sum(actual.get((r.category, 2024, r.order_month), 0.0) for r in fc)
    assert err / total <= max(0.20, 1.25 * base / total)

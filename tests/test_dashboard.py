"""Dashboard queries on the sample tables and on edge inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from procurelake import jobs
from procurelake.operators import dashboard
from procurelake.sources.schemas import CURATED_SCHEMAS


def test_available_years_falls_back_without_data(spark):
    empty = spark.createDataFrame([], CURATED_SCHEMAS["delivery_kpis"])
    assert [tuple(r) for r in dashboard.available_years(empty).collect()] == [(2023, True)]


def test_risk_distribution_filters_by_exact_region(spark, odd):
    suppliers = jobs._curated(spark, odd)["suppliers"]
    region = suppliers.where(F.col("region").isNotNull()).select("region").first().region
    rows = dashboard.risk_distribution(suppliers, region=region).collect()
    n = suppliers.where(F.col("region") == region).count()
    assert sum(r.supplier_count for r in rows) == n
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    # Region text must match exactly, trailing space included.
    spaced = region + " "
    levels = suppliers.where(F.col("region") == spaced).select("risk_flag").distinct().count()
    assert dashboard.risk_distribution(suppliers, region=spaced).count() == levels
    assert dashboard.risk_distribution(suppliers, region="Nowhere").count() == 0


def test_yearly_summary_for_a_given_year(spark, odd):
    dk = jobs._curated(spark, odd)["delivery_kpis"]
    row = dashboard.yearly_summary(dk, year=2023).first()
    months = dk.where(F.col("order_year") == 2023).collect()
    assert row.order_year == 2023
    assert row.total_orders == sum(m.total_orders for m in months)
    assert abs(row.avg_otif_pct - 100 * sum(m.delivery_rate for m in months) / len(months)) < 1e-9
    none = dashboard.yearly_summary(dk, year=1999).first()
    assert (none.total_orders, none.total_value, none.cancelled, none.avg_otif_pct) == (0, 0.0, 0, None)


def test_monthly_volume_labels(spark, odd):
    rows = dashboard.monthly_volume(jobs._curated(spark, odd)["delivery_kpis"], year=2024).collect()
    assert [r.month_label for r in rows][:3] == ["Jan", "Feb", "Mar"]
    assert [r.order_month for r in rows] == sorted(r.order_month for r in rows)

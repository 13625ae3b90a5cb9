"""Predictive jobs: the chance that an order arrives late, and monthly demand
per product category.

Both learn from aggregates Spark computes over the whole order history
(per-supplier, per-carrier, per-category and per-month groupings) and use only
what is known when an order is placed.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.session import checkpoint_root

SCORING_START = dt.datetime(2024, 7, 1)
# Prior weight (in orders) that pulls a thin group's late rate towards the
# overall rate.
SMOOTHING = 20.0
ENCODED_GROUPS = {
    "supplier_late_rate": ["supplier_id"],
    "carrier_late_rate": ["carrier"],
    "supplier_carrier_late_rate": ["supplier_id", "carrier"],
    "category_late_rate": ["category"],
    "product_late_rate": ["product_id"],
}
NUMERIC_FEATURES = [
    "promised_days", "log_quantity", "log_unit_price", "order_month_sin", "order_month_cos",
    "supplier_rating", "supplier_on_time", "supplier_defect", "supplier_lead_gap",
]


def wall_clock(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal, compared with zone-less order dates
    whatever the session time zone."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def model_frame(orders: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with a known delay, their label and the order-time attributes."""
    sup = suppliers.select(
        "supplier_id",
        F.col("rating").alias("supplier_rating"),
        F.col("on_time_rate").alias("supplier_on_time"),
        F.col("defect_rate").alias("supplier_defect"),
        F.col("lead_time_days").alias("_quoted_lead"),
    )
    cat = products.where(F.col("product_id").isNotNull()).select("product_id", "category")
    promised = F.timestamp_diff("DAY", F.col("order_date"), F.col("expected_date")).cast("double")
    month = F.month("order_date").cast("double")
    return (
        orders.where(F.col("delay_days").isNotNull())
        .join(sup, "supplier_id", "left")
        .join(cat, "product_id", "left")
        .select(
            "order_id",
            "supplier_id",
            "carrier",
            "category",
            "product_id",
            "order_date",
            (F.col("delay_days") > 0).cast("double").alias("label"),
            promised.alias("promised_days"),
            F.log1p(F.greatest(F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
                "log_quantity"
            ),
            F.log1p(F.coalesce(F.col("unit_price").cast("double"), F.lit(0.0))).alias("log_unit_price"),
            F.sin(month * (2 * 3.141592653589793 / 12)).alias("order_month_sin"),
            F.cos(month * (2 * 3.141592653589793 / 12)).alias("order_month_cos"),
            "supplier_rating",
            "supplier_on_time",
            "supplier_defect",
            (promised - F.col("_quoted_lead")).alias("supplier_lead_gap"),
        )
    )


def target_encodings(train: DataFrame) -> tuple[dict[str, DataFrame], Column]:
    """Smoothed late rate of each group seen in training, and the overall rate
    that unseen groups fall back to (null without training rows)."""
    prior = F.lit(train.agg(F.avg("label")).first()[0]).cast("double")
    tables = {}
    for name, keys in ENCODED_GROUPS.items():
        tables[name] = (
            train.groupBy(*keys)
            .agg(F.sum("label").alias("_late"), F.count(F.lit(1)).alias("_n"))
            .select(
                *keys,
                ((F.col("_late") + F.lit(SMOOTHING) * prior) / (F.col("_n") + F.lit(SMOOTHING))).alias(name),
            )
        )
    return tables, prior


def apply_encodings(frame: DataFrame, tables: dict[str, DataFrame], prior: Column) -> DataFrame:
    """Attach each group's late rate (null keys match the null group); groups
    not seen in training get the overall rate."""
    out = frame
    for name, keys in ENCODED_GROUPS.items():
        renamed = [f"_key{i}" for i in range(len(keys))]
        table = tables[name].select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], name)
        cond = [out[k].eqNullSafe(table[r]) for k, r in zip(keys, renamed)]
        out = out.join(table, cond, "left").drop(*renamed)
        out = out.withColumn(name, F.coalesce(F.col(name), prior))
    fill = {c: 0.0 for c in NUMERIC_FEATURES}
    return out.fillna(fill)


def model_version(train_rows: int) -> str:
    """A version tag from the model's settings and training size."""
    spec = f"logreg|{sorted(ENCODED_GROUPS)}|{NUMERIC_FEATURES}|{SMOOTHING}|{SCORING_START}|{train_rows}"
    return "late-" + hashlib.sha1(spec.encode()).hexdigest()[:10]


def late_delivery_model(orders: DataFrame, suppliers: DataFrame, products: DataFrame) -> tuple[DataFrame, str]:
    """Fit on orders placed before the scoring start, score the rest.

    Returns (order_id, p_late) for every scored order and the model version. Without
    both late and punctual orders to learn from, every order gets the overall rate.
    """
    # Training rows, scored rows and the five encodings all read this frame;
    # checkpointing it in the shared folder derives the cleaned orders once.
    checkpoint_root(orders.sparkSession)
    frame = model_frame(orders, suppliers, products).checkpoint()
    start = wall_clock(SCORING_START)
    train = frame.where(F.col("order_date") < start)
    score = frame.where(F.col("order_date") >= start)
    tables, prior = target_encodings(train)
    features = list(ENCODED_GROUPS) + NUMERIC_FEATURES
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )
    # The encoded training rows feed the scaler and every optimiser iteration;
    # a reliable checkpoint computes them once and keeps retries short.
    encoded_train = apply_encodings(train, tables, prior).checkpoint()
    version = model_version(encoded_train.count())
    if encoded_train.select("label").distinct().count() < 2:
        return score.select("order_id", F.coalesce(prior, F.lit(0.0)).alias("p_late")), version
    model = pipeline.fit(encoded_train)
    scaler, regression = model.stages[1:]
    # The fitted line as a plain expression: scoring needs no model objects in its plan.
    weights = zip(features, regression.coefficients, scaler.std, strict=True)
    line = sum((F.col(f) * float(w / s) for f, w, s in weights if s > 0), F.lit(float(regression.intercept)))
    p_late = 1 / (1 + F.exp(-line))
    return apply_encodings(score, tables, prior).select("order_id", p_late.alias("p_late")), version


FORECAST_START = dt.datetime(2024, 10, 1)
FORECAST_MONTHS = ((2024, 10), (2024, 11), (2024, 12))
# Growth factors are kept within these bounds so one odd year cannot swing a
# forecast wildly.
GROWTH_BOUNDS = (0.5, 2.0)


def monthly_category_units(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Actual ordered units per (category, year, month); unmatched products and
    null categories form one null category. Orders are reduced per product
    and month before the category is attached."""
    per_product = (
        orders.where(F.col("order_year").isNotNull())
        .groupBy("product_id", "order_year", "order_month")
        .agg(F.sum("quantity").alias("units"))
    )
    cat = products.where(F.col("product_id").isNotNull()).select("product_id", "category")
    return (
        per_product.join(cat, "product_id", "left")
        .groupBy("category", "order_year", "order_month")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("double").alias("units"))
    )


def demand_forecast_monthly(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Forecast units per category for October to December 2024 from orders
    placed before October 2024.

    Seasonal model: the same month one year earlier, scaled by the category's
    growth over the comparable months (January to September of both years),
    shrunk towards the all-category growth and kept within bounds. A category
    without last year's month falls back to its recent monthly mean times the
    all-category seasonal index of that month.
    """
    fit_orders = orders.where(F.col("order_date") < wall_clock(FORECAST_START))
    # One row per category and month: small whatever the order volume, and
    # read by every step below, so it is computed once.
    checkpoint_root(orders.sparkSession)
    actual = monthly_category_units(fit_orders, products).checkpoint()
    last_year = FORECAST_START.year - 1
    ytd = actual.where(F.col("order_month") < FORECAST_START.month)
    growth_parts = ytd.groupBy("category").agg(
        F.sum(F.when(F.col("order_year") == FORECAST_START.year, F.col("units"))).alias("_now"),
        F.sum(F.when(F.col("order_year") == last_year, F.col("units"))).alias("_before"),
    )
    all_now = growth_parts.agg(F.sum("_now")).scalar()
    all_before = growth_parts.agg(F.sum("_before")).scalar()
    overall = F.coalesce(F.try_divide(all_now, all_before), F.lit(1.0))
    shrink = growth_parts.agg(F.avg("_before")).scalar()
    growth = growth_parts.select(
        "category",
        F.least(
            F.greatest(
                F.try_divide(
                    F.coalesce("_now", F.lit(0.0)) + overall * shrink,
                    F.coalesce("_before", F.lit(0.0)) + shrink,
                ),
                F.lit(GROWTH_BOUNDS[0]),
            ),
            F.lit(GROWTH_BOUNDS[1]),
        ).alias("growth"),
    )
    same_month = actual.where(F.col("order_year") == last_year).select(
        F.col("category").alias("_c1"), F.col("order_month").alias("_m1"), F.col("units").alias("_last_year")
    )
    recent = (
        actual.where(F.col("order_year") == FORECAST_START.year)
        .groupBy("category")
        .agg(F.avg("units").alias("_recent_mean"))
        .withColumnRenamed("category", "_c2")
    )
    monthly_all = actual.where(F.col("order_year") == last_year).groupBy("order_month").agg(F.sum("units").alias("_m"))
    mean_month = monthly_all.agg(F.avg("_m")).scalar()
    seasonal = monthly_all.select(F.col("order_month").alias("_m3"), (F.col("_m") / mean_month).alias("_season"))
    targets = F.array(
        *[F.struct(F.lit(y).alias("order_year"), F.lit(m).alias("order_month")) for y, m in FORECAST_MONTHS]
    )
    grid = actual.select("category").distinct().select("category", F.inline(targets))
    g = growth.withColumnRenamed("category", "_c0")
    joined = (
        grid.join(g, grid["category"].eqNullSafe(g["_c0"]), "left")
        .join(
            same_month,
            grid["category"].eqNullSafe(same_month["_c1"]) & (grid["order_month"] == same_month["_m1"]),
            "left",
        )
        .join(recent, grid["category"].eqNullSafe(recent["_c2"]), "left")
        .join(seasonal, grid["order_month"] == seasonal["_m3"], "left")
    )
    fallback = F.col("_recent_mean") * F.coalesce(F.col("_season"), F.lit(1.0))
    units = F.coalesce(F.col("_last_year") * F.coalesce(F.col("growth"), overall), fallback, F.lit(0.0))
    return joined.select(
        "category",
        F.col("order_year").cast("int"),
        F.col("order_month").cast("int"),
        F.greatest(units, F.lit(0.0)).cast("double").alias("forecast_units"),
    )


PRODUCT_MONTHS = ((2024, 10), (2024, 11), (2024, 12), (2025, 1), (2025, 2), (2025, 3))
#: Months of its category's demand that a product's own record is weighed with.
CATEGORY_MONTHS = 1.0


def demand_forecast_by_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Forecast units for every product ordered before October 2024: the rest of 2024 from
    what was known by then, and the first quarter of 2025 from all orders.

    Most products sell in few months, so one month says little about another. A product's
    level is its mean over the last twelve months, with months without orders as zero and
    drawn slightly towards the products of its category. All products together give the
    calendar months their seasonal weights."""
    known = products.where("product_id is not null").select("product_id", "category")
    month = F.col("order_year") * 12 + F.col("order_month") - 1
    checkpoint_root(orders.sparkSession)
    monthly = (
        orders.where("order_year is not null").groupBy("product_id", month.alias("month"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))
        .join(known, "product_id").checkpoint()
    )
    cutoff = FORECAST_START.year * 12 + FORECAST_START.month - 1
    listed = monthly.where(F.col("month") < cutoff).select("product_id", "category").distinct()
    forecasts = []
    for end, months in ((cutoff, PRODUCT_MONTHS[:3]), (cutoff + 3, PRODUCT_MONTHS[3:])):
        before = monthly.where(F.col("month") < end)
        years = F.floor((F.lit(end - 1) - F.col("month")) / 12)
        season = (  # each month's share of its own twelve months, over all full years
            before.groupBy("month").agg(F.sum("units").alias("units"))
            .withColumn("share", F.try_divide("units", F.avg("units").over(Window.partitionBy(years))))
            .groupBy((F.col("month") % 12 + 1).alias("order_month")).agg(F.avg("share").alias("weight"))
        )
        recent = before.where(F.col("month") >= end - 12).groupBy("product_id").agg((F.sum("units") / 12).alias("own"))
        levels = listed.join(recent, "product_id", "left").fillna({"own": 0.0})
        usual = levels.groupBy("category").agg(F.avg("own").alias("usual")).withColumnRenamed("category", "_category")
        level = (F.col("own") * 12 + F.col("usual") * CATEGORY_MONTHS) / (12 + CATEGORY_MONTHS)
        ahead = F.inline(F.array(*(F.struct(F.lit(y).alias("order_year"), F.lit(m).alias("order_month")) for y, m in months)))
        forecasts.append(
            levels.join(usual, F.col("category").eqNullSafe(F.col("_category"))).select("product_id", level.alias("level"), ahead)
            .join(F.broadcast(season), "order_month", "left")
            .select("product_id", "order_year", "order_month", (F.col("level") * F.coalesce("weight", F.lit(1.0))).alias("forecast_units"))
        )
    return forecasts[0].union(forecasts[1])

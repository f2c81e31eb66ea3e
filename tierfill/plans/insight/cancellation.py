"""Order cancellation risk model, trained on orders old enough to have a known outcome."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.functions.dates import parse_date
from tierfill.operators.joins import join_summary
from tierfill.rules import ORDER_RECIPE, Recipe
from tierfill.sources.schemas import ORDER_KEY
from tierfill.sources.scratch import materialize

# Categorical columns that are target-encoded by their historical cancellation rate.
_TARGET_ENCODING_COLUMNS = ("customer_name", "site_code")
# Weight of the prior, in orders, when smoothing a group's rate toward the overall rate.
_PRIOR_ORDERS = 30
# Features are flags and logarithms; training discretizes each into this many bins per unit.
_CELLS_PER_UNIT = 5

_FEATURES = (
    "ln(1 + greatest(lead_days, 0))",
    "double(lead_days IS NULL)",
    "ln(1.0D + greatest(quantity, 0))",
    "double(coalesce(quantity, 0) <= 0)",
    "double(is_custom)",
    "double(copies > 1)",
    *(f"{column}_habit" for column in _TARGET_ENCODING_COLUMNS),
)


def score_recent_orders(
    orders: DataFrame,
    changes: DataFrame,
    recent_days: int = 180,
    recipe: Recipe = ORDER_RECIPE,
) -> DataFrame:
    """Return ``risk`` and the ``cancelled`` label for orders booked in the last ``recent_days``.

    A logistic regression is trained on older orders only. Its features are lead time, order size,
    flags for custom products and re-sent orders, and customer and site cancellation rates.
    """
    examples = materialize(_build_examples(orders, changes, recent_days, recipe))
    training = examples.filter("is_training")
    training_count, cancelled_count = training.agg(
        F.count("*"), F.count_if("cancelled")
    ).first()
    overall_rate = (cancelled_count + 0.5) / (training_count + 1)
    risk = F.lit(overall_rate)
    if 0 < cancelled_count < training_count:
        for column in _TARGET_ENCODING_COLUMNS:
            examples = _with_target_encoding(examples, training, column, overall_rate)
        risk = _fit_risk_model(examples.filter("is_training"), training_count)
    recent = examples.filter("NOT is_training")
    return recent.select(*ORDER_KEY, "booked_at", "cancelled", risk.alias("risk"))


def _build_examples(
    orders: DataFrame, changes: DataFrame, recent_days: int, recipe: Recipe
) -> DataFrame:
    """Return one row per order with its label and raw feature columns."""
    cancellations = (
        changes.filter("change_type = 'cancel'").select(*ORDER_KEY).distinct()
    )
    cutoff = orders.agg(
        F.expr(f"max(booked_at) - INTERVAL {int(recent_days)} DAYS")
    ).scalar()
    lead_days = F.datediff(parse_date("delivery_date"), F.col("booked_at").cast("date"))
    return (
        orders.dropna(subset=ORDER_KEY)
        .groupBy(*ORDER_KEY)
        .agg(
            F.min("booked_at").alias("booked_at"),
            F.count("*").alias("copies"),
            F.max(lead_days).alias("lead_days"),
            F.max("quantity").alias("quantity"),
            F.bool_or(~F.col("product_type").eqNullSafe(recipe.product)).alias(
                "is_custom"
            ),
            F.min(F.xxhash64("site")).alias("site_code"),
        )
        .join(
            cancellations.withColumn("cancelled", F.lit(True)), list(ORDER_KEY), "left"
        )
        .fillna({"cancelled": False})
        .withColumn("is_training", F.col("booked_at") < cutoff)
    )


def _with_target_encoding(
    examples: DataFrame, training: DataFrame, column: str, overall_rate: float
) -> DataFrame:
    """Add the log ratio of each group's smoothed cancellation rate to ``overall_rate``.

    The encoding is leave-one-out: an order's own label is excluded to avoid target leakage.
    """
    counts = training.groupBy(column).agg(
        F.count("*").alias("seen"), F.count_if("cancelled").alias("lost")
    )
    cancelled_count = (
        F.expr("lost - int(is_training AND cancelled)") + _PRIOR_ORDERS * overall_rate
    )
    order_count = F.expr("seen - int(is_training)") + _PRIOR_ORDERS
    encoding = F.coalesce(
        F.log(cancelled_count / order_count / overall_rate), F.lit(0.0)
    )
    with_counts = join_summary(examples, counts, [column])
    return with_counts.withColumn(f"{column}_habit", encoding).drop("seen", "lost")


def _fit_risk_model(training: DataFrame, row_count: int) -> Column:
    features = [F.expr(feature) for feature in _FEATURES]
    # Training scans its input many times, so bin similar orders into a single weighted row.
    bins = (F.rint(x * _CELLS_PER_UNIT).alias(f"x{i}") for i, x in enumerate(features))
    bin_centers = F.array(
        *(F.col(f"x{i}") / _CELLS_PER_UNIT for i in range(len(features)))
    )
    bin_counts = training.groupBy(F.expr("double(cancelled) AS label"), *bins).count()
    weighted_examples = materialize(bin_counts).withColumn(
        "features", array_to_vector(bin_centers)
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=1 / row_count, standardization=False
    )
    model = estimator.fit(weighted_examples)
    # Round coefficients to four decimals so that scores do not depend on task completion order.
    terms = (round(float(coef), 4) * x for coef, x in zip(model.coefficients, features))
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 4)))))

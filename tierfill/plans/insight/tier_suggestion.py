"""Customer priority tier suggestions based on order history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.functions.dates import parse_date
from tierfill.functions.units import zero_fill
from tierfill.operators.joins import cross_join_axis
from tierfill.plans.quality.screening import accepted_orders
from tierfill.sources.scratch import materialize

# Each feature is a per-customer mean logarithm, stored in integer hundredths to keep sums exact.
_FEATURES = ("size", "lead")
# Prior variance of a feature across a tier's customers, and assumed variance of individual orders.
_TIER_VARIANCE = 30**2
_ORDER_VARIANCE = 50**2


def suggest_tiers(orders: DataFrame, master: DataFrame) -> DataFrame:
    """Return the listed and predicted priority tier for each customer with orders.

    The model is Gaussian naive Bayes on order size and lead time. Its sufficient statistics are
    per-tier counts and sums, so a listed customer's own contribution can be subtracted. This gives
    exact leave-one-out predictions for all customers in one pass, with no folds or refitting.
    """
    labels = master.groupBy("customer_name").agg(
        F.min("priority").alias("listed_priority")
    )
    customers = materialize(
        _build_customer_features(orders).join(labels, "customer_name", "left")
    )
    moments = (
        F.expr(
            f"struct(count({x}) AS n, sum({x}) AS total, sum({x} * {x}) AS squares) AS {x}"
        )
        for x in _FEATURES
    )
    model = (
        customers.filter("listed_priority IS NOT NULL")
        .groupBy(F.col("listed_priority").alias("priority"))
        .agg(F.count("*").alias("members"), *moments)
    )
    # A null tier means no suggestion, and keeps customers in the output if no other tier exists.
    tier = F.col("tier")
    null_tier = customers.sparkSession.range(1).select(F.lit(None))
    rank = F.when(
        tier["members"] > _listed_tier_indicator(tier),
        F.struct(_log_posterior(tier), tier["priority"]),
    )
    return (
        cross_join_axis(
            customers, model.select(F.struct("*").alias("tier")).union(null_tier)
        )
        .groupBy("customer_name", "order_count", "listed_priority")
        .agg(F.max_by(tier["priority"], rank).alias("suggested_priority"))
    )


def _build_customer_features(orders: DataFrame) -> DataFrame:
    """Compute per-customer features, ignoring non-positive values, whose log is undefined."""
    lead_days = F.datediff(parse_date("delivery_date"), F.col("booked_at").cast("date"))
    features = (
        F.floor(F.avg(F.floor(100 * F.log(value)))).alias(feature)
        for feature, value in zip(_FEATURES, (F.col("quantity"), lead_days))
    )
    by_customer = accepted_orders(orders).groupBy("customer_name")
    return by_customer.agg(F.count("*").alias("order_count"), *features)


def _listed_tier_indicator(tier: Column) -> Column:
    return tier["priority"].eqNullSafe(F.col("listed_priority")).cast("int")


def _log_posterior(tier: Column) -> Column:
    """Return the customer's unnormalized leave-one-out log posterior for ``tier``."""
    is_member = _listed_tier_indicator(tier)
    score = F.log(tier["members"] - is_member)
    for feature in _FEATURES:
        value, moments = F.col(feature), tier[feature]
        count = moments["n"] - is_member
        total = zero_fill(moments["total"]) - is_member * value
        sum_squares = zero_fill(moments["squares"]) - is_member * value * value
        mean = total / F.greatest(count, F.lit(1))
        tier_variance = (sum_squares - total * mean + _TIER_VARIANCE) / F.greatest(
            count, F.lit(1)
        )
        variance = tier_variance + _ORDER_VARIANCE / F.col("order_count")
        score = score - zero_fill(
            (F.pow(value - mean, 2) / variance + F.log(variance)) / 2
        )
    return score

"""Supply trends, demand forecasts and shortage probabilities from planning records."""

from functools import reduce
from operator import mul
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfill.functions.dates import week_index, week_label
from tierfill.functions.units import exact_product, row_min, zero_fill
from tierfill.operators.joins import fill_grid, null_safe_join
from tierfill.plans.curves import DEMAND_FEED, SUPPLY_FEED
from tierfill.plans.insight.projection import forecast_series
from tierfill.plans.planning.transactions import normalize
from tierfill.rules import PLANNING_RECIPE, Recipe
from tierfill.sources.scratch import materialize

# Equal-probability standard normal quantiles, used to integrate numerically over demand.
_DEMAND_Z_SCORES = [NormalDist().inv_cdf((step + 0.5) / 64) for step in range(64)]
_SHORTFALL_Z_SCORES = {
    "shortfall_low": NormalDist().inv_cdf(0.1),
    "shortfall_high": NormalDist().inv_cdf(0.9),
}


def build_weekly_series(
    records: DataFrame, recipe: Recipe = PLANNING_RECIPE
) -> DataFrame:
    """Sum ``units`` by site, week and ``series`` (a component's supply or the product's demand)."""
    feed = F.col("feed")
    product = F.col("product_type")
    is_supply = (feed == SUPPLY_FEED) & product.isin(*recipe.components)
    is_demand = (feed == DEMAND_FEED) & (product == recipe.product)
    return (
        normalize(records)
        .filter(is_supply | is_demand)
        .groupBy(
            "site",
            product.alias("series"),
            week_index("delivery_date").alias("week_index"),
        )
        .agg(F.sum("quantity").alias("units"))
    )


def fit_supply_trends(
    records: DataFrame, recipe: Recipe = PLANNING_RECIPE
) -> DataFrame:
    """Fit a least-squares linear trend to weekly deliveries for each site and component.

    Weeks without deliveries count as 0. They add nothing to the sums and weeks are evenly spaced,
    so the fit is computed in closed form from two exact totals without filling in missing weeks.
    """
    supply = build_weekly_series(records.filter(F.col("feed") == SUPPLY_FEED), recipe)
    trends = (
        supply.groupBy("site", F.col("series").alias("component"))
        .agg(
            F.expr("bigint(max(week_index) - min(week_index) + 1) AS week_count"),
            F.expr("min(week_index) + max(week_index) AS twice_middle"),
            F.sum("units").alias("total"),
            F.sum(exact_product("week_index", "units")).alias("moment"),
        )
        .withColumn(
            "tilt", 2 * F.col("moment") - exact_product("twice_middle", "total")
        )
        .selectExpr(
            "site",
            "component",
            "week_count",
            "try_divide(6 * double(tilt), pow(week_count, 3) - week_count) AS slope",
            "total / week_count - slope * (week_count - 1) / 2 AS intercept",
            "total / week_count + slope * (week_count + 1) / 2 AS next_week_units",
        )
    )
    fit_columns = ("slope", "intercept", "next_week_units")
    return trends.withColumns(
        {x: F.expr(f"IF(abs({x}) <= 1e-6, 0, {x})") for x in fit_columns}
    )


def backtest_demand(
    records: DataFrame, horizon: int = 13, recipe: Recipe = PLANNING_RECIPE
) -> DataFrame:
    """Backtest each site's demand forecast, holding out the last ``horizon`` weeks.

    ``forecast`` is the predicted median, which minimizes absolute error. The output also includes
    the ``actual`` units and the training-period mean as a ``baseline``.
    """
    site_demand = records.filter(F.col("feed") == DEMAND_FEED).dropna(subset="site")
    demand = materialize(build_weekly_series(site_demand, recipe))
    first_week, last_week = _get_week_range(demand)
    cutoff = last_week - horizon
    training = demand.filter(F.col("week_index") <= cutoff)
    weekly_mean = F.sum("units") / (cutoff - first_week + 1)
    baselines = training.groupBy("site").agg(weekly_mean.alias("baseline"))
    forecasts = forecast_series(training, first_week, cutoff, horizon)
    with_actuals = fill_grid(forecasts, demand, ["site", "week_index"], ["units"])
    return null_safe_join(with_actuals, baselines, ["site"]).select(
        "site",
        week_label("week_index").alias("week"),
        F.col("units").alias("actual"),
        "baseline",
        F.round("median", 3).alias("forecast"),
    )


def forecast_shortage_probabilities(
    records: DataFrame,
    horizon: int = 13,
    half_life: float = 13,
    recipe: Recipe = PLANNING_RECIPE,
) -> DataFrame:
    """Forecast each site's shortage risk for the ``horizon`` weeks after the last record.

    The fit uses the full history, with weights that halve every ``half_life`` weeks of age.
    In addition to the week's expected supply and demand, each row contains:

    * ``expected_standing``: the limiting component's cumulative supply minus cumulative demand.
    * ``limiting_component``: the component with the lowest such balance.
    * ``shortfall_low`` and ``shortfall_high``: the 80% prediction interval for that component's
      cumulative shortfall, in units.
    * ``short_chance``: the probability that any component's cumulative balance is negative.
    * ``slipping_chance``: the probability that the week's demand exceeds that week's supply of
      any component. This still differentiates sites that already have a large backlog.
    """
    forecasts = _forecast_cumulative_series(
        materialize(build_weekly_series(records, recipe)), horizon, half_life
    )
    balances = [
        F.struct(
            (
                _series_measure(component, "expected_cum")
                - _series_measure(recipe.product, "expected_cum")
            ).alias("units"),
            F.lit(component).alias("component"),
            _series_measure(component, "variance_cum").alias("variance"),
        )
        for component in recipe.components
    ]
    min_balance = row_min(balances)
    stddev = F.sqrt(
        min_balance["variance"] + _series_measure(recipe.product, "variance_cum")
    )
    shortfalls = (
        F.greatest(F.round(z * stddev - min_balance["units"], 1), F.lit(0.0)).alias(
            name
        )
        for name, z in _SHORTFALL_Z_SCORES.items()
    )
    weekly_supplies = (
        F.round(_series_measure(component, "expected"), 1).alias(
            f"expected_supply_{letter.lower()}"
        )
        for component, letter in zip(recipe.components, recipe.letters)
    )
    return forecasts.groupBy("site", "week", F.col("ahead").alias("weeks_ahead")).agg(
        *weekly_supplies,
        F.round(_series_measure(recipe.product, "expected"), 1).alias(
            "expected_demand"
        ),
        F.round(min_balance["units"], 1).alias("expected_standing"),
        min_balance["component"].alias("limiting_component"),
        *shortfalls,
        _shortage_probability(recipe, "expected_cum", "variance_cum").alias(
            "short_chance"
        ),
        _shortage_probability(recipe, "expected", "variance").alias("slipping_chance"),
    )


def _forecast_cumulative_series(
    series: DataFrame, horizon: int, half_life: float
) -> DataFrame:
    """Forecast each series and add its expected cumulative total, including historical units."""
    keys = ["site", "series"]
    historical_totals = series.groupBy(*keys).agg(F.sum("units").alias("units_to_date"))
    cumulative_forecast = F.sum("expected").over(
        Window.partitionBy(*keys).orderBy("ahead")
    )
    return (
        null_safe_join(
            forecast_series(series, *_get_week_range(series), horizon, half_life),
            historical_totals,
            keys,
        )
        .withColumn("expected_cum", F.col("units_to_date") + cumulative_forecast)
        .withColumn("week", week_label("week_index"))
    )


def _get_week_range(series: DataFrame) -> tuple[int, int]:
    """Return the first and last week index, or ``(0, 0)`` for an empty DataFrame."""
    first_week, last_week = series.agg(F.min("week_index"), F.max("week_index")).first()
    return first_week or 0, last_week or 0


def _series_measure(series: str, measure: str) -> Column:
    """Return an aggregate selecting ``measure`` for ``series`` in a site-week, or 0 if absent."""
    return zero_fill(F.max(F.when(F.col("series") == series, F.col(measure))))


def _shortage_probability(recipe: Recipe, mean: str, variance: str) -> Column:
    """Return an aggregate for the probability that demand exceeds any component's supply.

    Demand and supplies are assumed to be independent and normal. All components share the same
    demand, so their coverage probabilities are multiplied conditional on each demand quantile.
    """

    def accumulate_coverage(acc: Column, z: Column) -> Column:
        # Units are integers; a 0.5 continuity correction counts supply equal to demand as covered.
        demand = (
            _series_measure(recipe.product, mean)
            + z * F.sqrt(_series_measure(recipe.product, variance))
            - 0.5
        )
        coverage_probs = (
            _normal_cdf(
                (_series_measure(component, mean) - demand)
                / F.sqrt(_series_measure(component, variance) + 0.01)
            )
            for component in recipe.components
        )
        return acc + reduce(mul, coverage_probs)

    coverage_sum = F.aggregate(F.lit(_DEMAND_Z_SCORES), F.lit(0.0), accumulate_coverage)
    return F.round(1 - coverage_sum / len(_DEMAND_Z_SCORES), 4)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 (Page, 1977)."""
    return (1 + F.tanh(0.7978845608 * (z + 0.044715 * F.pow(z, 3)))) / 2

"""Batch forecasting of weekly time series with a linear trend and multiplicative seasonality.

Small sites have too little data to fit alone, so estimates are pooled across the sites of each
``series``. Seasonality is shared, and each site's growth is shrunk toward the pooled rate unless
its own data show a significant difference. Every step is a Spark aggregation over weekly totals.

The model is fitted by weighted least squares on the actual values of all weeks. Weeks far above a
site's typical volume, such as data entry errors or opening stock, are downweighted as outliers.
If a half-life is given, weights also decay exponentially with age.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfill.operators.joins import null_safe_join
from tierfill.sources.scratch import materialize

_SERIES_KEYS = ["series", "site"]

# Search seasonal periods of 3 to 53 weeks. Keep the best if it explains more than the threshold
# times the noise variance, which gives a false positive rate of about 1% per series.
_CANDIDATE_PERIODS_EXPR = "sequence(3, 53)"
_SEASONALITY_THRESHOLD = 17

_ANGLE_EXPR = "2 * pi() * week_index / period"
_SEASONAL_FACTOR_EXPR = (
    f"greatest(1 + cosine * cos({_ANGLE_EXPR}) + sine * sin({_ANGLE_EXPR}), 0.2)"
)


def forecast_series(
    weekly: DataFrame,
    first_week: int,
    last_week: int,
    horizon: int,
    half_life: float = math.inf,
) -> DataFrame:
    """Fit ``units`` on week indexes ``first_week`` to ``last_week`` and forecast ``horizon`` weeks.

    Returns one row per ``series`` and ``site`` with data in that range and per 1-based forecast
    step ``ahead``. Each row has the ``expected`` units, their ``variance``, and ``variance_cum``,
    the variance of the cumulative forecast. Both variances include the uncertainty of the trend.
    ``median`` assumes a gamma distribution with this mean and variance (Wilson and Hilferty, 1931).
    """
    history = materialize(
        _with_robust_weight(
            weekly.filter(F.col("week_index").between(first_week, last_week))
        )
    )
    pooled_fit = materialize(
        _fit_pooled_trend_and_seasonality(history, first_week, last_week, half_life)
    )
    grid = history.select(*_SERIES_KEYS).distinct().join(pooled_fit, "series")
    # Rescale the weights so that they sum to the effective sample size.
    window = Window.partitionBy(*_SERIES_KEYS)
    weight_scale = F.sum("weight").over(window) / F.sum(F.pow("weight", 2)).over(window)
    site_fits = (
        null_safe_join(grid, history, [*_SERIES_KEYS, "week_index"], "left")
        .fillna({"units": 0, "usualness": 1.0})
        .selectExpr(
            "*",
            f"units / {_SEASONAL_FACTOR_EXPR} AS steady",
            "usualness * recency AS weight",
        )
        .withColumn("weight", F.col("weight") * weight_scale)
        .groupBy(*_SERIES_KEYS, "growth", "period", "cosine", "sine")
        .agg(*_weighted_regression_aggregates("steady"))
    )
    return (
        site_fits.selectExpr(
            "*",
            "greatest(variation - pow(own_slope, 2) * spread, 0) / greatest(weeks - 2, 1) AS noise",
            "own_slope - growth * level AS departure",
            "greatest(1 - try_divide(4 * noise / spread, pow(departure, 2)), 0) AS trust",
            "growth * level + trust * departure AS slope",
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("week_index", F.col("ahead") + last_week)
        .selectExpr(
            *_SERIES_KEYS,
            "ahead",
            "week_index",
            f"greatest(level + slope * (week_index - middle), 0) * {_SEASONAL_FACTOR_EXPR} AS expected",
            "noise * (1 + 1 / weeks + pow(week_index - middle, 2) / spread) AS variance",
            """expected * pow(
                greatest(1 - try_divide(variance, 9 * pow(expected, 2)), 0), 3
            ) AS median""",
            """noise * ahead * (
                1 + ahead / weeks + ahead * pow(week_index - (ahead - 1) / 2 - middle, 2) / spread
            ) AS variance_cum""",
        )
    )


def _weighted_regression_aggregates(column: str) -> list[Column]:
    """Return aggregates for a weighted linear fit of ``column`` and the sums for its errors."""
    exprs = (
        "sum(weight) AS weeks",
        "sum(weight * week_index) / weeks AS middle",
        f"sum(weight * {column}) / weeks AS level",
        "greatest(sum(weight * pow(week_index, 2)) - weeks * pow(middle, 2), 0.5) AS spread",
        f"(sum(weight * week_index * {column}) - weeks * middle * level) / spread AS own_slope",
        f"sum(weight * pow({column}, 2)) - weeks * pow(level, 2) AS variation",
    )
    return [F.expr(expr) for expr in exprs]


def _with_robust_weight(weekly: DataFrame) -> DataFrame:
    """Add an outlier weight: near 1 for typical weeks and 0.5 at four times the 90th percentile."""
    magnitude = F.nullif(F.abs("units"), F.lit(0))
    p90 = F.percentile_approx(magnitude, 0.9).over(Window.partitionBy(*_SERIES_KEYS))
    return weekly.withColumn(
        "usualness", 1 / (1 + F.pow(F.zeroifnull(magnitude / p90) / 4, 4))
    )


def _fit_pooled_trend_and_seasonality(
    history: DataFrame, first_week: int, last_week: int, half_life: float
) -> DataFrame:
    """Return each series' active weeks with ``recency`` weights, weekly ``growth`` and seasonality.

    If weeks with no records at any site are rare, they are treated as shutdowns or feed gaps and
    excluded. If they are common, they are treated as true zeros.
    """
    calendar = history.select("series").distinct()
    calendar = calendar.withColumn(
        "week_index", F.explode(F.sequence(F.lit(first_week), F.lit(last_week)))
    )
    inlier_share = "try_divide(sum(usualness * abs(units)), sum(abs(units)))"
    totals = history.groupBy("series", "week_index").agg(
        F.sum("units").alias("units"), F.expr(f"pow({inlier_share}, 4) AS usualness")
    )
    over_series = "OVER (PARTITION BY series)"
    weeks = (
        calendar.join(totals, ["series", "week_index"], "left")
        .selectExpr(
            "*", f"count(units) {over_series} / count(*) {over_series} AS share_active"
        )
        .filter("units IS NOT NULL OR share_active < 0.9")
        .fillna({"units": 0, "usualness": 1.0})
        .withColumn(
            "recency", F.pow(0.5, (last_week - F.col("week_index")) / half_life)
        )
        .withColumn("weight", F.expr("usualness * recency"))
    )
    pooled = weeks.join(
        weeks.groupBy("series").agg(*_weighted_regression_aggregates("units")), "series"
    ).selectExpr(
        "*",
        "level + own_slope * (week_index - middle) AS trend",
        "IF(level > 0, own_slope / level, 0) AS growth",
    )
    seasonality = _fit_seasonality(pooled)
    return pooled.select("series", "week_index", "recency", "growth").join(
        seasonality, "series"
    )


def _fit_seasonality(pooled: DataFrame) -> DataFrame:
    """Fit the best sinusoid to each detrended series, with zero amplitude if not significant."""
    return (
        pooled.selectExpr(
            "*",
            "sqrt(weight) AS scale",
            f"explode({_CANDIDATE_PERIODS_EXPR}) AS period",
        )
        .selectExpr(
            "*",
            "scale * (units - trend) AS residual",
            f"scale * trend * cos({_ANGLE_EXPR}) AS x",
            f"scale * trend * sin({_ANGLE_EXPR}) AS y",
        )
        .groupBy("series", "period")
        .agg(
            F.expr("try_divide(sum(residual * x), sum(x * x)) AS cosine"),
            F.expr("try_divide(sum(residual * y), sum(y * y)) AS sine"),
            F.expr(
                "cosine * sum(residual * x) + sine * sum(residual * y) AS explained"
            ),
            F.expr(
                f"""count(*) >= 2 * period + 4
                AND explained * (count(*) - 4)
                    > {_SEASONALITY_THRESHOLD} * (sum(residual * residual) - explained) AS stands_out"""
            ),
        )
        .selectExpr(
            "series",
            """struct(
                IF(stands_out, explained, 0) AS explained,
                period,
                IF(stands_out, cosine, 0) AS cosine,
                IF(stands_out, sine, 0) AS sine
            ) AS cycle""",
        )
        .groupBy("series")
        .agg(F.max("cycle").alias("cycle"))
        .select("series", "cycle.period", "cycle.cosine", "cycle.sine")
    )

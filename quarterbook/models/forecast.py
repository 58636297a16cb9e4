"""Forecast each company's quarterly expenses from its earlier quarters.

Log expenses are modelled as a per-company linear trend plus a seasonal offset shared by all
companies. Both components use robust estimators (medians or clipped means), because a mistyped filing can
be off by orders of magnitude.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, expr, greatest, least, lit

from quarterbook.frames import with_columns_no_pushdown
from quarterbook.functions.money import AMOUNT_TYPE
from quarterbook.functions.periods import quarter_index
from quarterbook.scratch import checkpoint
from quarterbook.sources.store import Store, Table

FORECASTS = Table(
    "forecasts",
    {
        "cnpj": "string",
        "actual": AMOUNT_TYPE,
        "last_known": AMOUNT_TYPE,
        "predicted": "double",
    },
)

# Quarter-over-quarter log differences are clipped to this magnitude.
_MAX_LOG_STEP = 0.7
# History length at which the slope is shrunk by half. The slope's variance falls with the cube of the length.
_SHRINKAGE_HALF_WEIGHT_LENGTH = 9


def forecast_latest_quarter(expenses: DataFrame) -> DataFrame:
    """Hold out the latest quarter and forecast it for every company with data for it and at least one earlier quarter.

    Returns ``cnpj``, the ``actual`` amount, the ``last_known`` earlier amount and the ``predicted`` amount.
    """
    amounts = expenses.filter("valor_despesas > 0").select(
        "cnpj", quarter_index().alias("quarter"), "valor_despesas"
    )
    series = (
        amounts.withColumn("target", amounts.selectExpr("max(quarter)").scalar())
        .groupBy("cnpj")
        .agg(
            F.max("quarter").alias("target"),
            expr("max(IF(quarter = target, valor_despesas, NULL)) AS actual"),
            expr(
                "sort_array(collect_list(IF(quarter < target, struct(quarter, valor_despesas), NULL))) AS history"
            ),
        )
    )
    series = checkpoint(series.filter("size(history) > 0"))
    forecasts = predict(
        series.filter("actual IS NOT NULL"), fit_seasonal_offsets(series)
    )
    return forecasts.selectExpr(
        "cnpj",
        "actual",
        "element_at(history, -1).valor_despesas AS last_known",
        "predicted",
    )


def fit_seasonal_offsets(series: DataFrame) -> list[float]:
    """Estimate the four log-scale seasonal offsets from the quarter-over-quarter changes in every ``history``."""
    adjacent_pairs = series.selectExpr(
        "inline(arrays_zip(history, slice(history, 2, size(history)))) AS (before, after)"
    )
    log_diff = expr("ln(after.valor_despesas) - ln(before.valor_despesas)")
    clipped_diff = greatest(least(log_diff, lit(_MAX_LOG_STEP)), lit(-_MAX_LOG_STEP))
    # Decimal sums are order-independent, so the model does not depend on the partitioning.
    mean_diffs = dict(
        adjacent_pairs.filter("after.quarter = before.quarter + 1")
        .groupBy(expr("after.quarter % 4"))
        .agg(avg(clipped_diff.cast("decimal(12,9)")))
        .collect()
    )
    if len(mean_diffs) < 4:
        return [0.0] * 4
    drift = sum(mean_diffs.values()) / 4
    return [
        float(offset)
        for offset in accumulate(mean_diffs[quarter] - drift for quarter in range(4))
    ]


def predict(series: DataFrame, seasonal_offsets: list[float]) -> DataFrame:
    """Add the ``predicted`` amount for each row's ``target`` quarter. ``history`` must be non-empty and sorted.

    The slope is the median over pairs of points half the history apart (Theil's abbreviated
    method), and is shrunk towards 0 for short histories.
    """
    seasonal_offset = "array({})[h.quarter % 4]".format(
        ", ".join(f"{offset:.12f}D" for offset in seasonal_offsets)
    )
    points = f"transform(history, h -> struct(h.quarter - target AS t, ln(h.valor_despesas) - {seasonal_offset} AS y))"
    half_size = "int(size(points) div 2)"
    first_half = f"slice(points, 1, {half_size})"
    second_half = f"slice(points, size(points) - {half_size} + 1, {half_size})"
    slopes = f"zip_with({first_half}, {second_half}, (a, b) -> try_divide(b.y - a.y, b.t - a.t))"
    shrinkage_factor = expr(
        f"1 / (1 + pow({_SHRINKAGE_HALF_WEIGHT_LENGTH} / size(points), 3))"
    )

    trends = with_columns_no_pushdown(series, points=expr(points))
    trends = with_columns_no_pushdown(
        trends, slope=coalesce(_array_median(slopes), lit(0.0)) * shrinkage_factor
    )
    intercept = _array_median("transform(points, p -> p.y - slope * p.t)")
    return trends.withColumn(
        "predicted", exp(intercept + lit(seasonal_offsets)[col("target") % 4])
    ).drop("points", "slope")


def publish_backtest(expenses: DataFrame, store: Store) -> DataFrame:
    """Publish and return the output of :func:`forecast_latest_quarter`, and report its error metrics.

    Reports the mean absolute log error of the model and of a naive baseline that repeats the last known amount.
    """
    with store.publish() as draft:
        draft.replace(FORECASTS, forecast_latest_quarter(expenses))
        metrics = draft.read(FORECASTS).selectExpr(
            "count(*) AS companies",
            "avg(abs(ln(predicted) - ln(actual))) AS model_error",
            "avg(abs(ln(last_known) - ln(actual))) AS baseline_error",
        )
        draft.report(**metrics.first().asDict())
    return draft.read(FORECASTS)


def _array_median(array_expr: str) -> Column:
    """Return the median of a SQL array expression, or null if the array is empty."""
    median_lambda = (
        "v -> (get(v, int((size(v) - 1) div 2)) + get(v, int(size(v) div 2))) / 2"
    )
    return expr(f"transform(array(sort_array({array_expr})), {median_lambda})[0]")

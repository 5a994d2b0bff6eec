"""Forecast each operator's next quarterly expenses from its history.

A single ridge autoregression on log totals is shared by all operators. Each example is centred on
the median of the operator's recent reports to normalize for size. Deviations are clipped so that a
quarter inflated by a misparsed amount has limited influence as either a label or a feature.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.core.storage import checkpoint
from quarterbook.models.features import with_features
from quarterbook.operators.series import aggregate_quarter_totals

NUM_LAGS = 6
LEVEL_WINDOW_SIZE = 4
MAX_DEVIATION = 0.6


def _clipped_deviation(log_total: Column) -> Column:
    """Return the clipped deviation from the operator's level, or 0 if the total is null."""
    deviation = F.coalesce(log_total - F.col("level"), F.lit(0.0))
    return F.greatest(F.least(deviation, F.lit(MAX_DEVIATION)), F.lit(-MAX_DEVIATION))


def _build_examples(series: DataFrame) -> DataFrame:
    """Build an example per quarter with history, with ``level`` and ``inputs`` from past data only."""
    operator_window = Window.partitionBy("cnpj").orderBy("quarter")
    log_total = F.log("total")
    quarter = F.col("quarter")
    lags = [
        F.max(log_total).over(operator_window.rangeBetween(-lag, -lag))
        for lag in range(1, NUM_LAGS + 1)
    ]
    season_indicators = [
        (F.pmod(quarter, F.lit(4)) == season).cast("double") for season in range(4)
    ]
    trailing_window = operator_window.rowsBetween(-LEVEL_WINDOW_SIZE, -1)
    level_age = F.log(quarter - F.avg(quarter).over(trailing_window))
    return (
        series.withColumn("level", F.percentile(log_total, 0.5).over(trailing_window))
        .withColumn(
            "inputs",
            F.array(*map(_clipped_deviation, lags), *season_indicators, level_age),
        )
        .withColumn("previous_total", F.lag("total").over(operator_window))
        .filter(F.col("level").isNotNull())
    )


def _fit_deviation_model(examples: DataFrame) -> Column:
    """Fit the regression on ``examples`` and return its prediction as a column expression.

    The weights are rounded so that forecasts do not depend on task completion order.
    """
    train_df = with_features(examples, F.col("inputs")).withColumn(
        "label", _clipped_deviation(F.log("total"))
    )
    if train_df.filter(F.col("label") != 0).isEmpty():
        return F.lit(0.0)
    model = LinearRegression(regParam=1e-3, solver="normal").fit(train_df)
    weights = enumerate(model.coefficients.toArray().round(6).tolist())
    terms = (F.col("inputs")[index] * weight for index, weight in weights)
    return sum(terms, F.lit(round(model.intercept, 6)))


def forecast_quarter(totals: DataFrame, target: int) -> DataFrame:
    """Forecast the quarter with index ``target`` for every operator with ``totals`` before it."""
    quarter = F.col("quarter")
    target_rows = totals.groupBy("cnpj").agg(
        F.lit(target).alias("quarter"), F.max(F.when(quarter == target, F.col("total")))
    )
    examples = checkpoint(
        _build_examples(totals.filter(quarter < target).union(target_rows))
    )
    forecast = F.exp(
        F.col("level") + _fit_deviation_model(examples.filter(quarter < target))
    )
    return examples.filter(quarter == target).select(
        "cnpj",
        "previous_total",
        F.col("total").alias("actual_total"),
        forecast.alias("forecast"),
    )


def forecast_last_quarter(fact: DataFrame, horizon: int = 0) -> DataFrame:
    """Hold out and forecast the fact table's last quarter, or forecast ``horizon`` quarters past it."""
    totals = checkpoint(
        aggregate_quarter_totals(fact.filter(F.col("valor_despesa") > 0))
    )
    (last_quarter,) = totals.agg(F.coalesce(F.max("quarter"), F.lit(0))).first()
    return forecast_quarter(totals, last_quarter + horizon)

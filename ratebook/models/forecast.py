"""One-month-ahead forecasts of reference rates, used as a baseline for checking new bulletins.

A rate change combines a market component, which has momentum, with series-specific noise, which is
mean-reverting. A linear regression learns both from their lagged changes.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.periods import period_to_month_index
from ratebook.models.linear import linear_score
from ratebook.operators.history import SERIES_KEYS, is_plausible_rate
from ratebook.scratch import materialize

OWN_LAGS = 6
MARKET_LAGS = 2

# The market change is the mean of the per-series changes, each clipped to this many points.
MAX_RATE_CHANGE = 2.0


def _with_recent_changes(segments: DataFrame) -> DataFrame:
    """Keep rates that have a value for the previous month, and add lag features as ``recent``."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("periodo")
    rate = F.col("tasa_referencial")
    month = period_to_month_index(F.col("periodo"))
    change = F.col("change")
    previous = F.when(F.lag(month).over(window) == month - 1, F.lag(rate).over(window))
    changes = (
        segments.filter(is_plausible_rate(rate))
        .select(
            *SERIES_KEYS, "periodo", rate.alias("actual"), previous.alias("previous")
        )
        .filter(F.isnotnull("previous"))
        .withColumn("change", F.col("actual") - F.col("previous"))
    )
    clipped_change = F.least(
        F.greatest(change, F.lit(-MAX_RATE_CHANGE)), F.lit(MAX_RATE_CHANGE)
    )
    market = changes.groupBy("periodo").agg(F.avg(clipped_change).alias("market"))
    lag_features = [
        *(
            F.lag(change - F.col("market"), lag + 1, 0.0).over(window)
            for lag in range(OWN_LAGS)
        ),
        *(F.lag("market", lag + 1, 0.0).over(window) for lag in range(MARKET_LAGS)),
    ]
    # Safe to broadcast: one row per calendar month, regardless of the number of sources.
    return changes.join(F.broadcast(market), "periodo").withColumn(
        "recent", F.array(*lag_features)
    )


def backtest_forecast(segments: DataFrame, first_test_period: int) -> DataFrame:
    """Train on the months before ``first_test_period`` and forecast the rest one month ahead.

    If the training data has no rate changes, fall back to the previous month's rate.
    """
    changes = materialize(_with_recent_changes(segments))
    is_test = F.col("periodo") >= first_test_period
    training = changes.filter(~is_test).withColumn(
        "features", array_to_vector("recent")
    )
    predicted = F.col("previous")
    if not training.filter(F.col("change") != 0).isEmpty():
        regression = LinearRegression(
            labelCol="change", fitIntercept=False, solver="normal"
        )
        predicted += linear_score(regression.fit(training), F.col("recent"))
    return changes.filter(is_test).select(
        *SERIES_KEYS, "periodo", "actual", "previous", predicted.alias("predicted")
    )

"""Run failure prediction, using logistic regression on each source's run history.

Failures come in streaks, and some sources are less reliable than others. The features therefore
include the outcome of the source's latest run and its historical failure rate.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.models.linear import linear_score
from ratebook.operators.ordered import with_preceding_aggregates
from ratebook.scratch import materialize

# Smooth each source's failure rate with a prior of one failure in ten runs.
PRIOR_FAILURES = 1
PRIOR_RUNS = 10


def _with_history_features(outcomes: DataFrame) -> DataFrame:
    """Add the ``history`` feature array, using only outcomes of runs started strictly earlier."""
    group_keys = ["source_id", "started_at"]
    runs = materialize(outcomes.select("run_id", *group_keys, "launcher", "failed"))
    n_runs = F.col("n_runs")
    n_failed = F.col("n_failed")
    counts = F.count("*").alias("n_runs"), F.count_if("failed").alias("n_failed")
    run_stats = with_preceding_aggregates(
        runs.groupBy(*group_keys).agg(*counts),
        ["source_id"],
        ["started_at"],
        sums={"runs_before": n_runs, "failures_before": n_failed},
        maxima={"latest": F.struct("started_at", (n_failed / n_runs).alias("failed"))},
    )
    failure_rate = (F.col("failures_before") + PRIOR_FAILURES) / (
        F.col("runs_before") + PRIOR_RUNS
    )
    history = F.array(
        F.round(F.zeroifnull("latest.failed"), 2),
        F.round(failure_rate, 2),
        (F.col("launcher") == "shell").cast("double"),
    )
    return runs.join(run_stats, group_keys).select(
        *runs.columns, history.alias("history")
    )


def predict_failures(outcomes: DataFrame, train_before: datetime) -> DataFrame:
    """Train on runs started before ``train_before`` and predict each later run's failure ``risk``.

    Unless the training data contains both classes, fall back to the source's smoothed failure rate.
    """
    runs = _with_history_features(outcomes)
    is_training = F.col("started_at") < F.lit(train_before.isoformat()).cast(
        "timestamp_ntz"
    )
    # The features have low cardinality, so each training iteration scans only a few weighted rows.
    examples = materialize(
        runs.filter(is_training)
        .groupBy("history", F.col("failed").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
        .withColumn("features", array_to_vector("history"))
    )
    risk = F.col("history")[1]
    if examples.select("label").distinct().count() == 2:
        model = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4).fit(
            examples
        )
        risk = 1 / (1 + F.exp(-linear_score(model, F.col("history"))))
    return runs.filter(~is_training).select(
        "run_id", "source_id", "failed", risk.alias("risk")
    )

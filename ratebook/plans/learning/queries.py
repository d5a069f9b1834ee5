"""Queries that fit a model. Predictive models are evaluated on data after the training period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratebook.models import curve_shapes, forecast, market_index, record_roles, run_risk
from ratebook.operators.history import term_curves
from ratebook.plans import inputs


def market_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly reference rate index, unaffected by changes in source or segment mix."""
    return market_index.market_rate_index(inputs.read_segment_rates(spark, data_dir))


def forecast_reference_rates(
    spark: SparkSession, data_dir: str, first_test_period: int = 202401
) -> DataFrame:
    """Backtest one-month-ahead reference rate forecasts against the published rates."""
    return forecast.backtest_forecast(
        inputs.read_segment_rates(spark, data_dir), first_test_period
    )


def cluster_term_curves(
    spark: SparkSession, data_dir: str, n_shapes: int = 4
) -> DataFrame:
    """Cluster deposit rate curves by shape and assign a cluster to each source and month."""
    return curve_shapes.cluster_curves(
        term_curves(inputs.read_other_rates(spark, data_dir)), n_shapes
    )


def predict_run_failure(
    spark: SparkSession, data_dir: str, train_before: str = "2024-08-01"
) -> DataFrame:
    """Predict each run's failure risk from earlier runs and return it with the actual outcome."""
    outcomes = inputs.read_run_outcomes(spark, data_dir)
    return run_risk.predict_failures(outcomes, datetime.fromisoformat(train_before))


def learn_record_roles(
    spark: SparkSession, data_dir: str, train_before: str = "2025-03-01"
) -> DataFrame:
    """Predict each record's role from content alone and return it with the position-based role."""
    pages = inputs.pages(spark, data_dir)
    return record_roles.predict_record_roles(
        pages, datetime.fromisoformat(train_before)
    )

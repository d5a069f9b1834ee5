"""Deduplication of the append-only rate tables to one valid row per source, month and label."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.numbers import finite
from ratebook.functions.periods import is_valid_period
from ratebook.targets import Target


def invalid_reason(target: Target) -> Column:
    """Return the reason a stored row fails validation, or null if it is valid."""
    is_rate_missing = reduce(
        or_, (finite(F.col(rate)).isNull() for rate in target.rates)
    )
    return (
        F.when(F.isnull(target.label), "no_label")
        .when(F.isnull("periodo"), "no_period")
        .when(
            ~is_valid_period(F.col("periodo"), F.col("fecha_carga")), "invalid_period"
        )
        .when(is_rate_missing, "no_rate")
    )


def valid_rows(stored_rates: DataFrame, target: Target) -> DataFrame:
    """Return the rows that have a label, a valid period and finite rates."""
    return stored_rates.filter(invalid_reason(target).isNull())


def invalid_rows(stored_rates: DataFrame, target: Target) -> DataFrame:
    """Return the rows that fail validation, each with its ``reason``."""
    return stored_rates.withColumn("reason", invalid_reason(target)).filter(
        F.isnotnull("reason")
    )


def compact(stored_rates: DataFrame, target: Target) -> DataFrame:
    """Keep the most recently loaded valid row per source, period and label, in the table schema.

    The remaining columns break ties, so the result is deterministic regardless of row order.
    """
    version = F.struct("fecha_carga", "page_id", *target.rates, *target.extras)
    return (
        valid_rows(stored_rates, target)
        .groupBy("source_id", "periodo", target.label)
        .agg(F.max(version).alias("latest"))
        .select("*", "latest.*")
        .select(*target.columns)
    )


def monthly_rates(stored_rates: DataFrame, target: Target) -> DataFrame:
    """Compact the table and select ``source_id, label, periodo`` and the rates for analysis.

    Each series (one source and label) has at most one row per valid calendar month. That bound
    makes it safe for analyses to use windows partitioned by series.
    """
    label = F.col(target.label).alias("label")
    return compact(stored_rates, target).select(
        "source_id", label, "periodo", *target.rates
    )

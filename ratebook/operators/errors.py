"""Grouping of caught errors by type and normalized message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.text import squeeze
from ratebook.operators.runs import deduplicate_audit_rows

# Matches tokens with a digit, slash or quote, which vary between occurrences of the same error.
VARYING_WORD = r"""(?<!\S)[^\s0-9/'"]*+[0-9/'"]\S*+"""


def error_signature(text: Column) -> Column:
    """Normalize an error message by replacing numbers, paths and quoted values with ``*``."""
    return squeeze(F.regexp_replace(text, VARYING_WORD, "*"))


def error_signatures(errors: DataFrame, runs: DataFrame) -> DataFrame:
    """Count errors, runs and sources per error type and signature, with first/last seen times."""
    group_keys = ["error_type", "signature"]
    return (
        deduplicate_audit_rows(errors)
        .fillna("", ["error_type", "error_text"])
        .withColumn("signature", error_signature(F.col("error_text")))
        .groupBy("run_id", *group_keys)
        .agg(F.count("*").alias("n_errors"))
        .join(runs, "run_id")
        .groupBy(*group_keys)
        .agg(
            F.sum("n_errors").alias("n_errors"),
            F.count("*").alias("n_runs"),
            F.count_distinct("source_id").alias("n_sources"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )

"""Run history: summaries, outcomes, failure streaks, overlaps and load reconciliation.

A ``service`` run writes to the load and error tables. A ``shell`` run only produces log output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions import summary_lines
from ratebook.functions.periods import to_period
from ratebook.functions.summary_lines import STATUS_ERROR, STATUS_OK
from ratebook.operators.logs import last_summary_lines
from ratebook.operators.ordered import with_preceding_aggregates
from ratebook.targets import RateTables, transform_and_union

RUN_ORDER = ["started_at", "run_id"]
OUTCOMES = ("ok", "error", "crashed")


def deduplicate_audit_rows(audit_rows: DataFrame) -> DataFrame:
    """Deduplicate a load or error table by ``run_id`` and ``seq``."""
    return audit_rows.dropDuplicates(["run_id", "seq"])


def _collect_by_seq(column_name: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("seq", column_name)))[column_name]


def load_metrics(loads: DataFrame) -> DataFrame:
    """Aggregate loads per run: ordered table names and processed, loaded and discarded counts."""
    return (
        deduplicate_audit_rows(loads)
        .groupBy("run_id")
        .agg(
            F.array_join(_collect_by_seq("target_name"), ", ").alias("tables_loaded"),
            F.sum(F.zeroifnull("processed")).alias("processed"),
            F.sum(F.zeroifnull("loaded")).alias("loaded"),
        )
        .withColumn("discarded", F.col("processed") - F.col("loaded"))
    )


def run_summaries(
    runs: DataFrame,
    loads: DataFrame,
    errors: DataFrame,
    offered: DataFrame | None = None,
) -> DataFrame:
    """Return each service run's status, tables, counts, duration, numbered errors and summary line.

    ``offered`` optionally provides each run's ID and total input row count. Input rows that never
    reached an append are then counted as both processed and discarded.
    """
    metrics_df = load_metrics(loads)
    if offered is not None:
        input_counts = offered.toDF("run_id", "processed")
        metrics_df = input_counts.join(metrics_df.drop("processed"), "run_id", "left")
        metrics_df = metrics_df.withColumn(
            "discarded", F.col("processed") - F.zeroifnull("loaded")
        )
    numbered_errors = F.transform(
        _collect_by_seq("error_text"),
        lambda text, index: F.format_string(
            "%d. %s", index + 1, F.coalesce(text, F.lit(""))
        ),
    )
    detail = F.array_join(numbered_errors, "; ").alias("detail")
    error_details = deduplicate_audit_rows(errors).groupBy("run_id").agg(detail)
    started_at = F.col("started_at")
    ended_at = F.col("ended_at")
    duration_s = F.when(ended_at >= started_at, (ended_at - started_at).cast("bigint"))
    count_columns = list(summary_lines.METRIC_LABELS)
    metrics_text = F.format_string(summary_lines.METRICS_FORMAT, *count_columns)
    return (
        runs.filter(F.col("launcher") == "service")
        .join(metrics_df, "run_id", "left")
        .join(error_details, "run_id", "left")
        .fillna(
            {
                "tables_loaded": summary_lines.NO_TABLES,
                **dict.fromkeys(count_columns, 0),
            }
        )
        .select(
            "run_id",
            "source_id",
            F.when(F.isnull("detail"), STATUS_OK)
            .otherwise(STATUS_ERROR)
            .alias("status"),
            "tables_loaded",
            *count_columns,
            duration_s.alias("duration_s"),
            summary_lines.format_duration(duration_s).alias("duration"),
            "detail",
        )
        .withColumn(
            "summary_line",
            summary_lines.format_summary(
                "status", "tables_loaded", metrics_text, "duration", "detail"
            ),
        )
    )


def run_outcomes(runs: DataFrame, errors: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Classify the ``outcome`` of each service and shell run as ``ok``, ``error`` or ``crashed``.

    Also adds ``failed`` (true for any outcome other than ``ok``) and the last ``summary`` line.
    """
    runs_with_errors = (
        errors.select("run_id").distinct().withColumn("caught", F.lit(True))
    )
    status = (
        F.when(
            F.col("launcher") == "shell", summary_lines.summary_status(F.col("summary"))
        )
        .when(F.col("caught"), STATUS_ERROR)
        .otherwise(STATUS_OK)
    )
    outcome = (
        F.when(F.isnull("ended_at"), "crashed")
        .when(F.col("status") == STATUS_OK, "ok")
        .when(F.col("status") == STATUS_ERROR, "error")
        .otherwise("crashed")
    )
    return (
        runs.filter(F.col("launcher").isin("service", "shell"))
        .join(runs_with_errors, "run_id", "left")
        .join(last_summary_lines(log_lines), "run_id", "left")
        .withColumn("status", status)
        .withColumn("outcome", outcome)
        .withColumn("failed", F.col("outcome") != "ok")
        .drop("caught", "status")
    )


def monthly_health(outcomes: DataFrame, loads: DataFrame) -> DataFrame:
    """Aggregate run outcomes and rows loaded by source and run start month."""
    metrics_text = summary_lines.parse_summary(F.col("summary"))["metrics"]
    reported_count = summary_lines.parse_metrics(metrics_text)["loaded"]
    rows_loaded = F.zeroifnull(
        F.when(F.col("launcher") == "shell", reported_count).otherwise(F.col("loaded"))
    )
    outcome = F.col("outcome")
    return (
        outcomes.join(load_metrics(loads).select("run_id", "loaded"), "run_id", "left")
        .withColumn("rows", rows_loaded)
        .groupBy("source_id", to_period(F.col("started_at")).alias("run_month"))
        .agg(
            F.count("*").alias("n_runs"),
            *(F.count_if(outcome == name).alias(f"n_{name}") for name in OUTCOMES),
            F.count_if((outcome == "ok") & (F.col("rows") == 0)).alias("n_idle"),
            F.sum("rows").alias("rows_loaded"),
        )
    )


def failure_streaks(outcomes: DataFrame) -> DataFrame:
    """Find each source's streaks of consecutive failed runs and when it recovered.

    Grouping by the count of earlier successes pairs each streak with the success that ends it.
    """
    failed = F.col("failed")
    started_at = F.col("started_at")
    running_counts = with_preceding_aggregates(
        outcomes.select("source_id", *RUN_ORDER, failed),
        ["source_id"],
        RUN_ORDER,
        sums={"earlier_successes": (~failed).cast("int")},
    )
    return (
        running_counts.groupBy("source_id", "earlier_successes")
        .agg(
            F.min_by("run_id", F.struct(*RUN_ORDER)).alias("first_run_id"),
            F.count_if(failed).alias("n_runs"),
            F.min(started_at).alias("first_failed_at"),
            F.max(F.when(failed, started_at)).alias("last_failed_at"),
            F.max(F.when(~failed, started_at)).alias("recovered_at"),
        )
        .filter(F.col("n_runs") > 0)
        .select(
            "first_run_id",
            "source_id",
            "n_runs",
            "first_failed_at",
            "last_failed_at",
            "recovered_at",
        )
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return runs that overlap other runs of the same source, with their overlap counts.

    A run overlaps those that start before it ends, minus those that end by the time it starts. Both
    are running counts over the source's start and end events, which avoids a self-join.
    """
    is_start = F.col("is_start")
    positive_duration_runs = runs.filter(F.col("ended_at") > F.col("started_at"))
    events = F.posexplode(F.array("ended_at", "started_at")).alias("is_start", "at")
    running_counts = with_preceding_aggregates(
        positive_duration_runs.select("source_id", "run_id", events),
        ["source_id"],
        ["at", "is_start", "run_id"],
        sums={"starts": is_start, "ends": 1 - is_start},
    )
    return (
        running_counts.groupBy("run_id", "source_id")
        .agg(
            (F.max("starts") - F.min("ends") - 1).alias("n_overlaps"),
            (F.min("starts") - F.min("ends")).alias("n_earlier"),
        )
        .filter(F.col("n_overlaps") > 0)
    )


def reconcile_loads(loads: DataFrame, stored_rates: RateTables) -> DataFrame:
    """Reconcile reported row counts against stored row counts for each page and target."""
    join_keys = ["page_id", "target_name"]
    reported_df = (
        deduplicate_audit_rows(loads)
        .groupBy(*join_keys)
        .agg(F.sum("loaded").alias("reported"))
    )
    stored_df = transform_and_union(
        stored_rates,
        lambda df, _: df.groupBy("page_id").agg(F.count("*").alias("stored_rows")),
    )
    reported_count = F.col("reported")
    stored_count = F.col("stored_rows")
    return (
        reported_df.join(stored_df, join_keys, "left")
        .fillna({"stored_rows": 0})
        .withColumn(
            "verdict",
            F.when(reported_count.isNull(), "unreported")
            .when(stored_count == reported_count, "match")
            .when(stored_count == 0, "missing")
            .when(stored_count < reported_count, "short")
            .otherwise("surplus"),
        )
    )

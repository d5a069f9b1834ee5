"""Queries over run history, logs and email notifications."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.jobs.outbox import queue_messages
from ratebook.jobs.warehouse import OUTBOX, Warehouse
from ratebook.operators import alerts, errors, logs, mail, runs
from ratebook.plans import inputs
from ratebook.sources.datasets import read_table


def _read_audit_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    names = "scrape_runs", "run_loads", "run_errors"
    return [read_table(spark, data_dir, name) for name in names]


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log_lines")


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's loaded tables and its processed, loaded and discarded row counts."""
    return runs.load_metrics(read_table(spark, data_dir, "run_loads"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audited run's status, tables, row counts, duration, errors and summary line."""
    return runs.run_summaries(*_read_audit_tables(spark, data_dir))


def run_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the success or error email for each audited run."""
    return mail.build_run_messages(*_read_audit_tables(spark, data_dir))


def append_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a copy of the outbox with each run's email queued for its source's recipients."""
    warehouse = Warehouse.at(spark, output_dir).seed(data_dir, [OUTBOX])
    sources = read_table(spark, data_dir, "rate_sources")
    queue_messages(run_messages(spark, data_dir), sources, warehouse)
    return warehouse.table(OUTBOX).read()


def outbox_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unsent emails per recipient."""
    return mail.outbox_backlog(read_table(spark, data_dir, "mail_outbox"))


def run_status_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each shell run's status from its logs, including runs that never reported one."""
    report = logs.status_report(
        read_table(spark, data_dir, "scrape_runs"), _read_log_lines(spark, data_dir)
    )
    [published_df] = Warehouse.at(spark, output_dir).publish({"run_status": report})
    return published_df


def parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's logged status, row counts and duration into metrics for aggregation."""
    return logs.parse_summary_metrics(_read_log_lines(spark, data_dir))


def crashed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shell runs that never reported a status, with their timestamps and last log line."""
    return logs.crashed_runs(
        read_table(spark, data_dir, "scrape_runs"), _read_log_lines(spark, data_dir)
    )


def run_alerts(
    spark: SparkSession, data_dir: str, project: str = "ratebook"
) -> DataFrame:
    """Build the chat alert for each shell run, including crashed runs."""
    runs_df = read_table(spark, data_dir, "scrape_runs")
    statuses = logs.status_report(runs_df, _read_log_lines(spark, data_dir))
    return alerts.build_run_alerts(statuses, runs_df, project)


def parse_log_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all run logs as structured entries, with each stack trace attached to its entry."""
    entries = logs.log_entries(_read_log_lines(spark, data_dir))
    [published_df] = Warehouse.at(spark, output_dir).publish({"log_entries": entries})
    return published_df


def approx_frequent_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent log line patterns across all runs, with approximate counts."""
    return logs.frequent_messages(_read_log_lines(spark, data_dir))


def monthly_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes and loaded rows per source and month across service and shell runs."""
    loads = read_table(spark, data_dir, "run_loads")
    return runs.monthly_health(inputs.read_run_outcomes(spark, data_dir), loads)


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group caught errors by type and message pattern, with the frequency and scope of each."""
    errors_df = read_table(spark, data_dir, "run_errors")
    return errors.error_signatures(
        errors_df, read_table(spark, data_dir, "scrape_runs")
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's streaks of consecutive failed runs, and when it recovered."""
    return runs.failure_streaks(inputs.read_run_outcomes(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs of the same source, which could both have passed the period filter."""
    return runs.overlapping_runs(read_table(spark, data_dir, "scrape_runs"))
